"""Best-fit packing of pieces into sequences by bin completion.

Pieces of equal length are interchangeable, so the plan needs only how many pieces there are
of each length: at most ``capacity`` numbers, whatever the corpus holds.  The planner takes the
largest remaining piece, searches the fillings around it, and repeats the best filling for as
many sequences as the counts allow.  Spark numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved

#: Choices tried to improve on best fit around one largest piece; the best filling found so far stands after that.
FILLINGS = 2000
#: Parts in which pieces of one length are numbered, so that no task gets a common length whole.
SLICES = 1024


def best_filling(room: int, lengths: list[int], counts: dict[int, int], fillings: int = FILLINGS) -> list[int]:
    """Lengths (with repeats) that fill ``room`` with the least waste, as large ones as possible.

    Branch and bound over ``lengths`` (ascending), with as many pieces of each as fit.  The first descent
    is the best-fit solution and first incumbent, and always complete.  After it, up to ``fillings``
    choices are tried: one piece less of the last length, and smaller ones instead.  A choice is pruned when all
    pieces that it leaves, taken together, would still waste as much as the best filling.  Fillings come
    from large to small pieces, so one that swaps a piece for several smaller ones of the same sum,
    which the larger piece dominates, never replaces it.
    """
    best, waste, left = [], room, fillings
    chosen: list[tuple[int, int]] = []  # place in lengths, pieces
    top, incumbent = len(lengths), False
    total: list[int] = []  # room that all pieces of the first lengths would take
    while True:
        while (at := min(bisect_right(lengths, room), top)) and (not incumbent or (left and room - total[at] < waste)):
            top = at - 1
            if n := min(counts[lengths[top]], room // lengths[top]):
                chosen.append((top, n))
                room -= n * lengths[top]
                left -= incumbent
        if room < waste:
            best, waste = chosen[:], room
        if not incumbent:
            incumbent = True
            if waste:
                total = [0, *accumulate(length * counts[length] for length in lengths)]
        if chosen and not chosen[-1][0]:  # fewer of the smallest length only lose room
            room += chosen.pop()[1] * lengths[0]
        if not (chosen and waste and left):
            return [lengths[at] for at, n in best for _ in range(n)]
        top, n = chosen.pop()
        room += lengths[top]
        if n > 1:
            chosen.append((top, n - 1))


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first, count, sequence, offset) that place every counted piece.

    Piece ``first + i`` of that length goes to sequence ``sequence + i`` at ``offset``, for i under ``count``.
    """
    counts = {length: n for length, n in counts.items() if n}
    lengths, used, sequence, runs = sorted(counts), dict.fromkeys(counts, 0), 0, []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        filling = [largest, *best_filling(capacity - largest, lengths, counts)]
        counts[largest] += 1
        times = min(counts[x] // n for x, n in Counter(filling).items())
        offset = 0
        for length in filling:
            runs.append((length, used[length], times, sequence, offset))
            used[length] += times
            counts[length] -= times
            offset += length
        sequence += times
        lengths = [x for x in lengths if counts[x]]
    return runs


def joined_runs(runs: list[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """``runs`` with a last field ``copies``: runs of one length that lie side by side in the same sequences are one."""
    joined: list[tuple[int, int, int, int, int, int]] = []
    for length, first, count, sequence, offset in runs:
        if joined and (joined[-1][0], *joined[-1][2:4]) == (length, count, sequence):
            joined[-1] = (*joined[-1][:5], joined[-1][5] + 1)
        else:
            joined.append((length, first, count, sequence, offset, 1))
    return joined


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (long): its place in sequences of ``capacity``.

    Column ``length`` (1 to ``capacity``) says how long a piece is; all others are carried along,
    but for those that have the new columns' names.  The places of a sequence follow each
    other from 0 without gaps.  Repeated rows are packed each, and no rows give no rows.

    ``pieces`` is computed twice, first to count lengths.  Where that costs more than storing it,
    pass a stored table.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Rows of one length and hash are equal, so it doesn't matter which of them gets which number.
    rows = pieces.select(*kept).withColumn("_hash", F.xxhash64(*kept)).withColumn("_slice", F.pmod("_hash", F.lit(SLICES)))
    per_slice = saved(rows.groupBy(F.col("length").cast("long").alias("_length"), "_slice").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("_length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_slice.select("_length", "_slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))

    counts = {r["_length"]: r["n"] for r in per_slice.groupBy("_length").agg(F.sum("n").alias("n")).collect()}
    if any(x is None or not 0 < x <= capacity for x in counts):
        raise ValueError(f"piece lengths must be 1 to {capacity}")
    runs = pieces.sparkSession.createDataFrame(
        joined_runs(packing_plan(counts, capacity)), "_run_length long, _first long, _count long, _sequence long, _offset long, _copies long"
    )
    within = Window.partitionBy("_length", "_slice").orderBy("_hash")
    placed = (
        rows.withColumn("_length", F.col("length").cast("long")).withColumn("_rank", F.row_number().over(within) - 1)
        .join(bases, ["_length", "_slice"])
        .withColumn("_index", F.col("_base") + F.col("_rank"))
    )
    run = (F.col("_length") == F.col("_run_length")) & (F.col("_index") >= F.col("_first")) & (F.col("_index") < F.col("_first") + F.col("_count") * F.col("_copies"))
    place = F.col("_index") - F.col("_first")
    # The runs are bounded by the number of lengths, not by the pieces.
    return placed.join(F.broadcast(runs), run).select(
        *kept,
        (F.col("_sequence") + place % F.col("_count")).alias("sequence_id"),
        (F.col("_offset") + F.floor(place / F.col("_count")) * F.col("_run_length")).alias("offset"),
    )
