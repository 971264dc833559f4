"""Groups of linked keys, through chains of any length.

Links turn into stars around each group's smallest key.  Two steps alternate: every key
hands its larger neighbours, then its smaller ones, to the smallest key it knows.
Both keep what is connected connected, and the number of rounds grows with
the logarithm of the longest chain.  A key with very many links is reduced to its
minimum before the shuffle, and its neighbours are looked up in a join that adaptive execution
can split, so they never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.sources.sinks import staged


def _handed_over(links: DataFrame, larger: bool) -> DataFrame:
    """One step over ``links`` (high, low): each key's larger (or smaller) neighbours go to its smallest one."""
    down = links.select(F.col("high").alias("key"), F.col("low").alias("other"))
    if larger:
        both = down.unionByName(links.select(F.col("low").alias("key"), F.col("high").alias("other")))
        moved = links.select(F.col("low").alias("key"), F.col("high").alias("other"))
    else:
        both = moved = down
    smallest = both.groupBy("key").agg(F.min("other").alias("least")).withColumn("least", F.least("key", "least"))
    pairs = moved.join(smallest, "key").select(F.col("other").alias("high"), F.col("least").alias("low"))
    if not larger:  # the key itself goes there too
        pairs = pairs.unionByName(smallest.select(F.col("key").alias("high"), F.col("least").alias("low")))
    return pairs.filter(F.col("high") > F.col("low")).distinct()


def smallest_in_group(links: DataFrame, a: str, b: str) -> DataFrame:
    """(key, group): the smallest key that links reach, for every linked key but the smallest itself.

    ``links`` holds pairs of keys in the columns ``a`` and ``b``; NULLs and links of a key
    to itself are ignored.  Keys are compared as Spark sorts them (text bytewise).
    """
    proper = links.filter(F.col(a) != F.col(b))
    current = staged(proper.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = None
    while True:
        marks = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.xxhash64("low", "high"))).first()
        if marks == before or not marks[0]:
            return current.select(F.col("high").alias("key"), F.col("low").alias("group"))
        before = marks
        current = staged(_handed_over(_handed_over(current, larger=True), larger=False))
