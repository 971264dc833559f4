"""Finds licence notices in texts by votes of word pairs on diagonals.

Every pair of neighbouring words in every text meets the notices' pairs in a join.  A match votes for a
diagonal: the place in the text where the notice would begin.  All pairs of a notice on one diagonal
are an exact occurrence.  Words that were put in or left out move the rest of a notice to a
neighbouring diagonal, so neighbours are merged before their span is verified.

Built-in expressions only; of a text only pairs that match are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved

#: Phrases that count wherever all their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Terms that Creative Commons licences add to attribution, in short and as they are spelt out.
_TERMS = {
    "nc": ("*noncommercial", "*non *commercial"), "sa": ("*sharealike", "*share *alike"), "nd": ("*noderivatives", "*noderivs", "*no *derivatives"),
}
_TERM_SETS = (("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd"))
#: Notices that may be quoted with small changes, and their labels.  Words after ``*`` tell a licence from others and must be there.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version *2 0": "apache-2.0",
    "licensed under the apache license version *1 *1": "apache-1.1",
    "licensed under the apache license version *1 *0": "apache-1.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license": "gpl",
    "licensed under the gnu general public license version *2": "gpl-2.0",
    "licensed under the gnu general public license version *3": "gpl-3.0",
    "licensed under the gnu general public license *v2": "gpl-2.0",
    "licensed under the gnu general public license *v3": "gpl-3.0",
    "licensed under the gnu *lesser general public license": "lgpl",
    "licensed under the gnu *lesser general public license version *2 *1": "lgpl-2.1",
    "licensed under the gnu *lesser general public license version *3": "lgpl-3.0",
    "licensed under the gnu *affero general public license": "agpl",
    "licensed under the gnu *affero general public license version *3": "agpl-3.0",
    "licensed under cc by 4 0": "cc-by",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "this work is dedicated to the public domain": "public-domain",
} | {
    f"licensed under cc by {' '.join(f'*{term}' for term in terms)} 4 0": "-".join(["cc-by", *terms]) for terms in _TERM_SETS
} | {
    f"licensed under a creative commons attribution {' '.join(spelt)} 4 0 international license": "-".join(["cc-by", *terms])
    for terms in _TERM_SETS for spelt in product(*(_TERMS[term] for term in terms))
}
#: What stands between words: ASCII but for digits and letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def licence_words(text: str) -> Column:
    """Words of digits, a-z and all characters beyond ASCII, after A-Z is lower-cased."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.split(lowered, _BETWEEN)


def licence_notices(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, slack: int = 3, least_cover: float = 0.7
) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row of ``docs``.

    ``n_base`` counts the places of all ``phrases``, and the next two say where the first and last one starts, from 0.
    ``labels`` adds those of ``notices`` of which at least ``least_cover`` of the word pairs stand in order,
    at most ``slack`` words out of place from one to the next, and all words marked by ``*``.  Where several notices
    match the same words, the one with most pairs there counts, then the one with fewest missing.  Labels are distinct, sorted and joined by commas.
    ``score`` is the best share of a notice or phrase found, 0 if none.

    Null and empty texts have no words; repeated rows get a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    marked = [(i, text.split(), label, i < len(phrases)) for i, (text, label) in enumerate([*phrases.items(), *notices.items()])]
    patterns = [(i, [w.lstrip("*") for w in words], label, base) for i, words, label, base in marked]
    # A marked word is there if the pair that ends or the one that starts with it is.
    needs = [[[at - 1, at] for at, w in enumerate(words) if w.startswith("*")] for _, words, _, _ in marked]
    named = spark.createDataFrame(
        [(i, label, len(words) - 1, base, needs[i]) for i, words, label, base in patterns],
        "pattern int, label string, pairs int, base boolean, needs array<array<int>>",
    )
    pairs = spark.createDataFrame(
        [(i, at, a, b) for i, words, _, _ in patterns for at, (a, b) in enumerate(zip(words, words[1:]))], "pattern int, at int, a string, b string"
    ).select("pattern", "at", F.xxhash64(F.xxhash64("a"), F.xxhash64("b")).alias("pair"))

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("content", F.xxhash64("text"))
    # Separators at the ends of a text leave empty words there, which are not counted.
    words = texts.select("doc_id", "content", licence_words("text").alias("words"))
    counted = words.withColumn("skip", F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)).select(
        "doc_id", "content", "skip",
        F.greatest(F.size("words") - F.col("skip") - F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0), F.lit(0)).cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # The whole text's pairs leave the array only here; all later steps see matches.
    pair_hashes = F.zip_with("hashes", F.slice("hashes", F.lit(2), F.size("hashes")), lambda a, b: F.xxhash64(a, b))
    matches = (
        counted.select("content", "skip", F.posexplode(pair_hashes).alias("place", "pair"))
        .join(F.broadcast(pairs), "pair")  # as many rows as the patterns have words
        .select("content", "pattern", "at", (F.col("place") - F.col("skip") - F.col("at")).cast("long").alias("diagonal"))
    )
    votes = saved(matches.distinct().groupBy("content", "pattern", "diagonal").agg(F.collect_set("at").alias("ats")))
    votes = votes.join(F.broadcast(named), "pattern")

    exact = votes.where(F.col("base") & (F.size("ats") == F.col("pairs"))).groupBy("content").agg(
        F.count("*").alias("n_base"), F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"), F.collect_set("label").alias("base_set")
    )
    along = Window.partitionBy("content", "pattern").orderBy("diagonal")
    moved = F.when(F.col("diagonal") - F.lag("diagonal").over(along) <= slack, 0).otherwise(1)
    spans = (
        votes.where("not base").withColumn("moved", moved).withColumn("span", F.sum("moved").over(along))
        .groupBy("content", "pattern", "span", "label", "pairs", "needs")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
            F.min(F.col("diagonal") + F.array_min("ats")).alias("begin"), F.max(F.col("diagonal") + F.array_max("ats") + 1).alias("end"),
        )
        .withColumns({"matched": F.size("ats"), "cover": F.size("ats") / F.col("pairs")})
        .where((F.col("cover") >= least_cover) & F.forall("needs", lambda need: F.arrays_overlap(need, F.col("ats"))))
    )
    in_text = Window.partitionBy("content").orderBy("begin", "end", "pattern")
    apart = F.when(F.col("begin") <= F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1)), 0).otherwise(1)
    notice = F.max_by(F.struct("label", "cover"), F.struct("matched", "cover", "label"))
    spans = (
        spans.withColumn("apart", apart).withColumn("place", F.sum("apart").over(in_text))
        .groupBy("content", "place").agg(notice.alias("notice"))
        .groupBy("content").agg(F.collect_set("notice.label").alias("notice_set"), F.max("notice.cover").alias("cover"))
    )
    found = saved(exact.join(spans, "content", "full"))
    none = F.array().cast("array<string>")
    base = F.coalesce("base_set", none)
    return counted.select("doc_id", "content", "n_words").join(found, "content", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("notice_set", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("cover", F.lit(0.0))).alias("score"),
    )
