"""Prepares a training corpus: good documents, without repeats, mixed and packed.

Every stage takes (spark, docs, source_dir) and returns a DataFrame.  ``run`` writes each result as
Parquet in the shared checkpoint folder and hands it to the next stage.

Null and empty texts are judged like any other by the classifier, hold no passages, are copies of each other, and
pack as an end mark alone.  Other columns come back as they were, and no documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import queries
from ledgerwise.llm.line_dedup import shared_lines_removed
from ledgerwise.llm.mixing import mixed
from ledgerwise.llm.packing import pack
from ledgerwise.llm.quality import quality_scores
from ledgerwise.llm.simhash import simhash_groups
from ledgerwise.llm.storage import saved
from ledgerwise.llm.tokens import token_pieces

#: The columns that stages read.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that returns the columns of its input unchanged, whatever names it uses for its own.

    Columns other than those of documents travel through it as one.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, source_dir)
        packed = docs.select(*(c for c in docs.columns if c in COLUMNS), F.struct(*(F.col(f"`{c}`") for c in others)).alias("_others"))
        return stage(spark, packed, source_dir).select(*(F.col(f"_others.`{c}`") if c in others else F.col(c) for c in docs.columns))

    return run_stage


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.learnt_quality(docs, queries.table(spark, source_dir, "labels"))
    return quality_scores(docs, model, keep=docs.columns).where("score >= 0.3").select(*docs.columns)


@keeps_columns
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those of which nothing is left go."""
    texts = shared_lines_removed(docs).where(F.expr("n_removed_lines = 0") | F.col("text").rlike(r"\S"))
    return texts.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@keeps_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-copies; documents without an id stay."""
    groups = simhash_groups(docs, shingle_words=3, distance=2)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mixture's documents; those of several epochs come as often."""
    return mixed(docs, epochs=4).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 4,096."""
    return pack(token_pieces(docs, capacity=4096, end_id=1), capacity=4096)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each),
    ("mixing to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``source_dir``."""
    docs = queries.table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir))
    return docs
