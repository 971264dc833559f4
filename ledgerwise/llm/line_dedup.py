"""Removes passages that a document shares with an earlier one.

A passage is a block of neighbouring lines that one earlier document holds as a block too, blank
lines aside.  Every such block is made of smallest blocks: those that start or end at one of its
lines and have just enough words.  So many words in a row are rare, and their hashes pair a document with the
first one that holds them: thousands of holders of a block cost one pair each.

Each pair is aligned by patience diff: the longest row of common blocks that stand in the same order in both documents
comes first, then the same among those left, such as moved ones.  Aligned blocks are deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved

#: An odd number and its inverse modulo 2**64: hashes of blocks are polynomials in it.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Rows of blocks in equal order that are looked for in a pair; what is left then is aligned block by block.
PASSES = 16


def smallest_blocks(hashes: list[np.ndarray], words: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """(each hash, first line, last line, next line) of blocks that no line can leave without going below ``min_words``.

    ``hashes`` holds one or more independent hashes of each line.  Lines without words don't count: blocks reach
    over them, and the next line is the next one with words.
    """
    position = np.flatnonzero(words)
    n = len(position)
    so_far = np.concatenate([[0], np.cumsum(words[position], dtype=np.int64)])
    starts = np.arange(n)[so_far[:-1] + min_words <= so_far[-1]]
    stops = np.arange(1, n + 1)[so_far[1:] >= min_words]
    first = np.concatenate([starts, np.searchsorted(so_far, so_far[stops] - min_words, "right") - 1])
    stop = np.concatenate([np.searchsorted(so_far, so_far[starts] + min_words), stops])
    first, stop = np.divmod(np.unique(first * (n + 1) + stop), n + 1)
    powers, inverses = (np.append(np.uint64(1), np.cumprod(np.full(n, x, np.uint64))) for x in (BASE, INVERSE))
    found = []
    for own in hashes:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own[position].view(np.uint64) * powers[:-1], dtype=np.uint64)])
        found.append(((sums[stop] - sums[first]) * inverses[first]).view(np.int64))
    return *found, position[first], position[stop - 1], np.append(position, len(words))[stop]


def in_equal_order(places: list[int]) -> list[int]:
    """Indices of a longest part of ``places`` that never falls."""
    tops: list[int] = []  # lowest last place of such a part of each length
    ends: list[int] = []
    before = [-1] * len(places)
    for i, place in enumerate(places):
        length = bisect_right(tops, place)
        before[i] = ends[length - 1] if length else -1
        tops[length : length + 1], ends[length : length + 1] = [place], [i]
    row = ends[-1:]
    while row and before[row[-1]] >= 0:
        row.append(before[row[-1]])
    return row[::-1]


def aligned_blocks(shared: list[dict]) -> list[list[dict]]:
    """The blocks (keeper, there, first and others) that a document shares with earlier ones, in rows that align.

    A row's blocks belong to one earlier document, the keeper, and stand in the order of their lines ``there``.
    """
    rows, pairs = [], defaultdict(list)
    for block in sorted(shared, key=lambda x: (x["first"], x["last"])):
        pairs[tuple(block["keeper"].values())].append(block)
    for left in pairs.values():
        for _ in range(PASSES):
            if not left:
                break
            row = in_equal_order([block["there"] for block in left])
            rows.append([left[i] for i in row])
            taken = set(row)
            left = [block for i, block in enumerate(left) if i not in taken]
        rows += [[block] for block in left]
    return rows


def lines_left(blocks: list[tuple[int, int, int]]) -> tuple[list[dict[str, int | None]], int]:
    """Runs of lines that stay without ``blocks`` (first, last, next line), and how many lines go.

    Blank lines between two blocks go with them.  The last run has no ``stop``: it goes to the end.
    """
    passages: list[list[int]] = []
    for first, last, following in sorted(blocks):
        if passages and first <= passages[-1][2]:
            passages[-1][1:] = max(passages[-1][1], last), max(passages[-1][2], following)
        else:
            passages.append([first, last, following])
    starts, stops = [0, *(last + 1 for _, last, _ in passages)], [*(first for first, _, _ in passages), None]
    return [{"start": a, "stop": b} for a, b in zip(starts, stops)], sum(last + 1 - first for first, last, _ in passages)


def shared_lines_removed(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with ``text`` less the passages of ``min_words`` words or more (1 at least) that an earlier one holds.

    Adds ``n_removed_lines`` (long), which counts blank lines inside passages too.  Documents are in order
    of doc_id, null last, then of text; the first to hold a passage keeps it.  Lines are equal when they are
    so but for white space at their ends.  Blank lines are never compared; those around a passage stay.
    Rows that repeat a document with its doc_id count as one and all keep their text.  Null and empty texts
    come back as they are, and other columns are carried along, but for one that is named ``n_removed_lines``.
    """
    carried = docs.drop("n_removed_lines")
    document = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    lines = F.transform(F.split("text", "\n"), lambda part: F.trim(F.regexp_replace(part, r"^[\s]+|[\s]+$", "")))
    measured = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias("check"), F.when(line == "", 0).otherwise(F.size(F.split(line, r"\s+"))).alias("words")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("lines")
            hashes, checks, words = (x.to_numpy(zero_copy_only=False) for x in column.flatten().flatten())
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            parts = zip(*(np.split(x, ends[:-1]) for x in (hashes, checks, words))) if len(ends) else []
            found = [smallest_blocks([h, c], w, min_words) for h, c, w in parts]
            if found:
                owner = batch.column("document").take(pa.array(np.repeat(np.arange(len(found)), [len(x[0]) for x in found])))
                hashed, checked, *places = (np.concatenate(x) for x in zip(*found))
                columns = [owner, pa.array(hashed), pa.array(checked), *(pa.array(x.astype(np.int32)) for x in places)]
                yield pa.RecordBatch.from_arrays(columns, ["document", "hash", "check", "first", "last", "following"])

    kind = f"struct<no_id: boolean, id: {docs.schema['doc_id'].dataType.simpleString()}, content: bigint>"
    held = saved(
        docs.where("text is not null").select(document.alias("document"), measured.alias("lines"))
        .mapInArrow(blocks, f"document {kind}, hash long, check long, first int, last int, following int")
    )
    # Two hashes tell blocks apart, since one would take some for equal in a very large corpus.
    keepers = saved(
        held.groupBy("hash", "check").agg(F.min(F.struct("document", "first")).alias("keeper"), F.max("document").alias("latest"))
        .where("keeper.document < latest").select("hash", "check", F.col("keeper.document").alias("keeper"), F.col("keeper.first").alias("there"))
    )
    shared = (
        held.join(keepers, ["hash", "check"]).where("keeper < document")
        .groupBy("document").agg(F.collect_list(F.struct("keeper", "there", "first", "last", "following")).alias("blocks"))
    )

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        for batch in batches:
            found = [
                lines_left([(block["first"], block["last"], block["following"]) for aligned in aligned_blocks(row.as_py()) for block in aligned])
                for row in batch.column("blocks")
            ]
            columns = [*batch.select(["id", "content"]).columns, pa.array([x for x, _ in found], runs), pa.array([n for _, n in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "content", "runs", "removed"])

    doomed = saved(
        shared.select("document.id", "document.content", "blocks")
        .mapInArrow(left, f"id {docs.schema['doc_id'].dataType.simpleString()}, content long, runs array<struct<start: int, stop: int>>, removed long")
    )
    # Whether this side is small depends on the corpus; a merge join costs the same per row at every size.
    marked = carried.alias("docs").join(
        doomed.hint("merge"), F.col("docs.doc_id").eqNullSafe(doomed["id"]) & (F.xxhash64("docs.text") == doomed["content"]), "left"
    )
    text = F.when(F.col("runs").isNull(), F.col("docs.text")).otherwise(keep_lines("docs.text", "runs"))
    return marked.select(
        *(text.alias("text") if c == "text" else F.col(f"docs.`{c}`") for c in carried.columns),
        F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def keep_lines(text: str, runs: str) -> Column:
    """The lines of ``text`` in the array ``runs`` of (start, stop)."""

    def kept(parts: Column) -> Column:
        return F.flatten(F.transform(runs, lambda run: F.slice(parts, run["start"] + 1, F.coalesce(run["stop"], F.size(parts)) - run["start"])))

    # An array of one array, so that the text is split once and not for every run.
    return F.array_join(F.flatten(F.transform(F.array(F.split(text, "\n")), kept)), "\n")
