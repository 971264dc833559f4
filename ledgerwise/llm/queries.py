"""The operators over a folder of tables, with the parameters used in production.

Every function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.byte_bpe import decoded, encoded
from ledgerwise.llm.embedding_dedup import embedding_groups
from ledgerwise.llm.filter_audit import filter_interactions
from ledgerwise.llm.html_text import page_texts
from ledgerwise.llm.licences import licence_notices
from ledgerwise.llm.line_dedup import shared_lines_removed
from ledgerwise.llm.line_rules import ruled
from ledgerwise.llm.manifest import digest_of, folded, manifest, path_digest, proofs
from ledgerwise.llm.mixing import mixed
from ledgerwise.llm.packing import pack
from ledgerwise.llm.quality import Network, fit_quality_model, quality_scores
from ledgerwise.llm.samples import fold, sampled, sentences_sampled, texts_of
from ledgerwise.llm.simhash import simhash_groups
from ledgerwise.llm.storage import saved
from ledgerwise.llm.tokens import token_pieces
from ledgerwise.llm.toxicity import fit_toxicity_model, toxicity_scores

#: Labelled documents that a classifier learns from at most: toxic and clean ones, trusted and unlabelled ones.
TOXIC_ROWS, CLEAN_ROWS, QUALITY_ROWS = 1000, 1500, 10_000
#: Toxicity is learnt from sentences with about so many characters of a longer text; scored texts are read whole.
TRAINING_CHARACTERS = 20_000


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; fold 1 of 3 is held out from training."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels").where(fold("doc_id", 3) != 1)
    rows = labels.select("doc_id", "toxic").distinct().join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sample = sampled(rows.where("toxic = 1"), TOXIC_ROWS).union(sampled(rows.where("toxic = 0"), CLEAN_ROWS))
    learnt = texts_of(docs, sample).select(sentences_sampled(F.col("text"), TRAINING_CHARACTERS).alias("text"), "toxic").collect()
    model = fit_toxicity_model([r["text"] for r in learnt], [r["toxic"] == 1 for r in learnt])
    return _judged(toxicity_scores(docs, model), fold("doc_id", 3) == 1, 0.7)


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return page_texts(table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    texts = shared_lines_removed(table(spark, source_dir, "documents"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = token_pieces(table(spark, source_dir, "documents"), capacity=4096, end_id=1)
    return pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")), capacity=4096)


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_groups(table(spark, source_dir, "embeddings"), threshold=0.93)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_notices(table(spark, source_dir, "documents"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it; a source counts as a host."""
    return ruled(table(spark, source_dir, "documents"), host="source").drop("text")


def learnt_quality(docs: DataFrame, labels: DataFrame) -> Network | None:
    """A classifier learnt from the documents that ``labels`` trust and from unlabelled ones."""
    good = sampled(labels.where("quality = 1").select("doc_id").distinct(), QUALITY_ROWS)
    others = sampled(docs.select("doc_id").distinct(), QUALITY_ROWS)
    return fit_quality_model(texts_of(docs, good.withColumn("trusted", F.lit(True)).union(others.withColumn("trusted", F.lit(False)))))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; labels of fold 0 of 5 are held out from training."""
    labels = table(spark, source_dir, "labels").where(fold("doc_id", 5) != 0)
    docs = table(spark, source_dir, "documents")
    return _judged(quality_scores(docs, learnt_quality(docs, labels)), fold("doc_id", 5) == 0, 0.3)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of every document's three-word shingles and its group of near-copies."""
    return simhash_groups(table(spark, source_dir, "documents"), shingle_words=3, distance=2)


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents of a mixture as large as the corpus, up to four epochs of small sources."""
    return mixed(table(spark, source_dir, "documents"), epochs=4).select("doc_id", "domain", "lang", "source", "tokens", "epoch")


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proof of every document against the corpus digest, tried on a copy in which a third of the texts is lower-cased.

    The copy stands in for a corpus that was changed after its digest was published.
    """
    docs = table(spark, source_dir, "documents")
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, digest_of("doc_id", "source", "lang", "n_chars", lower))
    found = proofs(manifest(docs.withColumn("changed", changed), carried=["changed"]))
    return found.select(
        "doc_id", "leaf", "subroot", "root", path_digest("path").alias("proof_sha256"), folded(F.coalesce("changed", "leaf"), "path").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five quality filters remove per language, for every order of them."""
    return filter_interactions(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def document_token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text that they give back."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = decoded(encoded(table(spark, source_dir, "documents"), ranks), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"),
    )


def _judged(scores: DataFrame, held_out: Column, least: float) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
