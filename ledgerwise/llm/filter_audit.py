"""How quality filters interact: what each one removes, for every order they could run in.

Which filters a document fails is one of 2**n masks.  For every mask a table holds one big integer with
a field for each step of each order, so adding up integers counts all outcomes at once.  Fields are wide enough
for any number of documents, so sums never carry from one into the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a field: more than any count of documents needs.
FIELD = 64
#: The filters, one letter each: few words, repeated words, capitals, symbols, a text seen before.
FILTERS = "ABCDE"
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
#: All bytes of a character but its first.
_CONTINUATION = bytes(range(0x80, 0xC0))


@cache
def packed_outcomes(filters: str) -> dict[str, list[int]]:
    """For each outcome and mask, an integer with a field per step of every order that is 1 where the outcome occurs.

    Bit i of a mask says that a document fails filter i.  Orders are in the order of ``permutations``.
    """
    steps = [(order[:at], own) for order in permutations(range(len(filters))) for at, own in enumerate(order)]
    packed = {outcome: [] for outcome in OUTCOMES}
    for mask in range(1 << len(filters)):
        fields = dict.fromkeys(OUTCOMES, 0)
        for place, (before, own) in enumerate(steps):
            gone, fails = any(mask >> i & 1 for i in before), mask >> own & 1
            one = 1 << place * FIELD
            fields["kept"] |= one * (not gone and not fails)
            fields["removed"] |= one * (not gone and fails)
            fields["redundant"] |= one * (gone and fails)
            fields["unique_fails"] |= one * (mask == 1 << own)
        for outcome, value in fields.items():
            packed[outcome].append(value)
    return packed


def unpacked(total: int, fields: int) -> list[int]:
    """The counts in the fields of a sum."""
    width = FIELD // 8
    data = total.to_bytes(fields * width, "little")
    return [int.from_bytes(data[at : at + width], "little") for at in range(0, len(data), width)]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, others) with ``mask``, the filters A to D that a text fails, and ``content``, its digest, for text."""
    others = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, digests = [], []
            for text in batch.column("text"):
                text = text.as_py() or b""
                words = text.split()  # of bytes: the six ASCII white-space characters alone
                characters = len(text if text.isascii() else text.translate(None, _CONTINUATION))
                masks.append(
                    (len(words) < 200)
                    | (100 * len({*words}) < 50 * len(words)) << 1
                    | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > 3 * characters) << 2
                    | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3
                )
                digests.append(hashlib.sha256(text).digest()[:16])
            yield pa.RecordBatch.from_arrays(
                [*batch.select(others).columns, pa.array(masks, pa.int32()), pa.array(digests, pa.binary())], [*others, "mask", "content"]
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    texts = docs.withColumn("text", F.col("text").cast("string").cast("binary"))
    return texts.mapInArrow(measure, f"{kinds}, mask int, content binary")


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts per value of ``part`` for each step of each order of the filters A to E.

    A text fails A with under 200 words, B if under half of its words are distinct, C if over 3 % of its characters
    are capitals A-Z, D if it holds any of ``#$%&*|``, and E if a document with a smaller doc_id has the same text.

    Returns (part, filter_order, step) and long counts: ``kept`` after the step, ``removed`` by it, ``redundant`` (it fails
    them, but an earlier filter removed them), ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed by it though ``labels`` (doc_id, quality, toxic) has quality 1, or with toxic 1), and
    ``shapley``, what its filter removes in all orders together.

    Null texts are empty ones, and a null part is the empty string.  Repeated rows count each; those with one doc_id don't
    make each other fail E.  A null doc_id is the smallest.  A document with several labels has a label if any row has it.
    No documents give no rows; other columns are ignored.
    """
    rows = failed_filters(docs.select("doc_id", "text", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")))
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    kinds = ["content", "part", "mask", "good", "toxic"]
    marked = rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    # The copies of one text in a kind are a single row before they meet, with how many have their smallest doc_id.
    per_id = marked.groupBy("doc_id", *kinds).agg(F.count("*").alias("n"))
    first = F.min(F.struct("doc_id", "n"))
    copies = per_id.groupBy(*kinds).agg(F.sum("n").alias("n"), first.alias("first"))
    smallest = F.min("first").over(Window.partitionBy("content"))
    originals = F.when(F.col("first.doc_id").eqNullSafe(smallest["doc_id"]), F.col("first.n")).otherwise(0)
    copy = 1 << FILTERS.index("E")
    counted = (
        copies.withColumn("originals", originals)
        .select("part", "good", "toxic", F.inline(F.array(
            F.struct("mask", F.col("originals").alias("n")), F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))
        )))
        .groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
    )

    def outcomes(rows: pd.DataFrame) -> pd.DataFrame:
        packed, orders = packed_outcomes(FILTERS), ["".join(order) for order in permutations(FILTERS)]
        fields = len(orders) * len(FILTERS)

        def count(outcome: str, of: pd.DataFrame) -> list[int]:
            return unpacked(sum(packed[outcome][mask] * n for mask, n in zip(of["mask"].tolist(), of["n"].tolist())), fields)

        found = pd.DataFrame({
            "part": rows["part"].iloc[0], "filter_order": np.repeat(orders, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders)),
            **{outcome: count(outcome, rows) for outcome in OUTCOMES},
            "good_lost": count("removed", rows[rows["good"]]), "toxic_lost": count("removed", rows[rows["toxic"]]),
        })
        own = [letter for order in orders for letter in order]
        return found.assign(shapley=found.groupby(own)["removed"].transform("sum"))

    counts = ", ".join(f"{c} long" for c in (*OUTCOMES, "good_lost", "toxic_lost", "shapley"))
    return counted.groupBy("part").applyInPandas(outcomes, f"part string, filter_order string, step int, {counts}")
