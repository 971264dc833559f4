"""Quality rules on words and lines, and removal of lines that a host repeats across documents.

All of it is built-in expressions: texts are never shuffled, only hashes of their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved

SPACE = " \t\n\x0b\f\r"
_SPACES = r"[ \t-\r]+"


def words_of(text: str) -> Column:
    """Words between ASCII white space; no words for null and empty texts."""
    inner = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE))
    return F.filter(F.split(inner, _SPACES), lambda w: w != "")


def lines_of(text: str) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")


def _next(array: str, by: int = 1) -> Column:
    """``array`` moved forward by ``by`` places."""
    return F.slice(F.col(array), F.lit(1 + by), F.greatest(F.size(array), F.lit(1)))


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    ``n_repeat_words`` counts the words in windows of three that occur twice or more in the text.
    Windows are sorted by hash, so a long text costs no more per word than a short one.
    """
    first = docs.withColumns({"_words": words_of("text"), "_lines": lines_of("text")})
    second = first.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    ).drop("_words", "_lines")
    pairs = second.withColumn("_pairs", F.zip_with("_hashes", _next("_hashes"), lambda a, b: F.xxhash64(a, b)))
    windows = pairs.withColumn(
        "_windows", F.slice(F.zip_with("_pairs", _next("_hashes", 2), lambda a, b: F.xxhash64(a, b)), F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0)))
    ).drop("_pairs", "_hashes")
    ranked = windows.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("_windows")
    repeated = F.filter(F.zip_with("_sorted", _next("_sorted"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))), lambda x: x.isNotNull())
    starts = ranked.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(repeated)))).drop("_sorted")
    covered = F.zip_with("_starts", _next("_starts"), lambda a, b: F.when(a.isNull(), 0).otherwise(F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))))
    return starts.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda s, x: s + x), F.lit(0)).cast("long")).drop("_starts")


def normal_line(line: Column) -> Column:
    """Lines that differ only in case, digits or white space are one."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACE))), r"\d+", "0"), _SPACES, " ")


def ruled(docs: DataFrame, host: str = "source", line_documents: int = 20, least_left: float = 0.3) -> DataFrame:
    """(doc_id, measures, n_frequent_words, base_failed, kept, text) for every row of ``docs``.

    A line is frequent on a host when more than ``line_documents`` different texts there hold it; copies of
    one text count once, so a page that was crawled often isn't taken for a template.
    ``base_failed`` marks texts of under 50 words, or with over half their words in repeated windows.
    The others are ``kept`` unless removing frequent lines leaves less than ``least_left`` of their words.
    ``text`` is what the removal leaves, and null for a null text; measures are those of the whole text.

    Null and empty texts have no words and fail; null hosts count as one host; repeated rows
    each get their row; columns other than doc_id, text and ``host`` are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    line = F.struct(normal_line(F.col("line")).alias("line"), F.size(F.split(F.btrim("line", F.lit(SPACE)), _SPACES)).alias("n"))
    lines = saved(
        texts.where("text is not null").select("host", F.xxhash64("text").alias("content"), F.explode(lines_of("text")).alias("line"))
        .select("host", "content", line.alias("x"))
        .groupBy("host", "content", F.xxhash64("x.line").alias("hash")).agg(F.sum("x.n").alias("n"))
    )
    frequent = saved(lines.groupBy("host", "hash").agg(F.count("*").alias("documents")).where(F.col("documents") > line_documents).select("host", "hash"))
    depleted = saved(lines.join(frequent, ["host", "hash"]).groupBy("host", "content").agg(F.sum("n").alias("n_frequent_words"), F.collect_list("hash").alias("frequent")))

    measured = text_measures(texts.withColumn("content", F.xxhash64("text")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.filter(F.split("text", "\n"), lambda line: (F.btrim(line, F.lit(SPACE)) == "") | ~F.array_contains("frequent", F.xxhash64(normal_line(line))))
    frequent_words = F.coalesce("n_frequent_words", F.lit(0)).cast("long")
    return (
        measured.join(depleted, ["host", "content"], "left")
        .withColumns({"base_failed": failed, "n_frequent_words": frequent_words})
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("n_frequent_words") >= least_left * F.col("n_words")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_frequent_words", "base_failed", "kept",
                F.when(F.col("frequent").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"))
    )
