"""Choosing rows per key: first, latest, all tied, and numbering.

These use a ranking window followed straight away by a filter on the rank.
Spark turns that pattern into a ``WindowGroupLimit`` that keeps only the
leading rows of each key inside every map partition *before* the shuffle, so a
key holding a large share of the rows sends at most one (or the tied) rows per
partition across the network instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Key = str | Column


def _cols(items: Sequence[Key]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def first_per_key(df: DataFrame, keys: Sequence[Key], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (give a full tie-breaker)."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def ties_per_key(df: DataFrame, keys: Sequence[Key], order: Sequence[Column]) -> DataFrame:
    """All rows tied for first place under ``order`` within each key."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn("_pick", F.rank().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def number_within(df: DataFrame, keys: Sequence[Key], order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each key."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))
