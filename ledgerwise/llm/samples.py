"""Folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document, 0 to ``folds`` - 1: the CRC-32 of its id as text; null for a null id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sampled(rows: DataFrame, at_most: int) -> DataFrame:
    """At most ``at_most`` rows, the same ones each time: those whose doc_id hashes lowest."""
    return rows.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)


def sentences_sampled(text: Column, characters: int) -> Column:
    """``text``, or sentences from all over it with about so many characters if it is longer.

    A sentence is in or out by its hash, so the choice is the same each time.
    """
    share = F.lit(1_000_000.0 * characters) / F.length(text)
    some = F.filter(F.split(text, r"(?<=[.!?])\s+|\n"), lambda sentence: F.pmod(F.xxhash64(sentence), F.lit(1_000_000)) < share)
    return F.when(F.length(text) <= characters, text).otherwise(F.array_join(some, "\n"))


def texts_of(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The documents of a bounded ``sample`` of distinct doc_ids, with its columns and their ``text``."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
