"""Join helpers with exact SQL semantics.

``exclude_not_in`` reproduces ``x NOT IN (SELECT k FROM r)`` without the
null-aware anti-join, which Spark always broadcasts: it runs an ordinary
(shuffled or size-checked broadcast) ``left_anti`` join on the key and applies
the two NULL rules from a one-row summary of the right side (a scalar subquery).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _right_summary(keys: DataFrame):
    # One scalar subquery summarises the right side: -1 if it holds a NULL key,
    # otherwise its row count (0 when empty).  It runs once as a one-row aggregate.
    return keys.agg(
        F.when(F.count_if(F.col("_k").isNull()) > 0, F.lit(-1)).otherwise(F.count(F.lit(1)))
    ).scalar()


def exclude_not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` is NOT IN ``right.right_key`` (SQL rules).

    * If the right side holds a NULL key, nothing passes.
    * A NULL left key passes only when the right side is empty.
    """
    keys = right.select(F.col(right_key).alias("_k"))
    summary = _right_summary(keys)
    survivors = left.join(
        keys.filter(F.col("_k").isNotNull()).distinct(),
        left[left_key] == F.col("_k"),
        "left_anti",
    )
    return survivors.filter((summary >= 0) & (F.col(left_key).isNotNull() | (summary == 0)))


def join_routed(
    left: DataFrame, right: DataFrame, route: Column, keys: dict[str, tuple[str, str]], spread: str
) -> DataFrame:
    """Left join in which each row's ``route`` names the key pair it is matched on.

    ``keys`` maps a route to its (left column, right column).  A row with another
    or no route, or a NULL key, matches nothing and comes back with NULLs.  Keys
    of all routes share one shuffle: the right side is read once and has a row per
    route.  Rows that can't match are spread by the column ``spread`` (unique, not
    NULL) instead of meeting in the partition of NULL.  Column names of the two
    sides must differ.
    """
    chosen = None
    for name, (own, _) in keys.items():
        key = F.concat(F.lit(f"{name}:"), F.col(own).cast("string"))
        chosen = F.when(route == name, key) if chosen is None else chosen.when(route == name, key)
    wanted = left.withColumn("_key", F.coalesce(chosen, F.concat(F.lit(":"), F.col(spread).cast("string"))))
    offered = F.array_compact(
        F.array(*[F.concat(F.lit(f"{name}:"), F.col(other).cast("string")) for name, (_, other) in keys.items()])
    )
    return wanted.join(right.withColumn("_key", F.explode(offered)), "_key", "left").drop("_key")


def mark_not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str, out: str) -> DataFrame:
    """``left`` with boolean ``out`` = ``left_key NOT IN right.right_key`` (SQL rules, NULL as false).

    For plans that need the test on some rows only: one left join against the
    distinct right keys flags every row, instead of filtering a copy of ``left``.
    """
    keys = right.select(F.col(right_key).alias("_k"))
    summary = _right_summary(keys)
    hits = keys.filter(F.col("_k").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    flagged = left.join(hits, left[left_key] == hits["_k"], "left")
    passes = (summary >= 0) & (
        (F.col(left_key).isNotNull() & F.col("_hit").isNull()) | (summary == 0)
    )
    return flagged.withColumn(out, F.coalesce(passes, F.lit(False))).drop("_k", "_hit")
