"""Mixes documents to target weights along a tree of domain, language and source.

A token budget flows down the tree.  The children of a node share its budget by weight; one that
holds too little text gives what it can't use to its siblings, and only what a whole subtree
can't use goes to the siblings of its ancestors.  Each leaf then repeats its documents
for whole epochs and takes the rest from the start of one more epoch in seeded order.

That order is the order of a hash, so the start of an epoch is all documents up to a certain
hash.  The hash is found from sums per range of hashes and the documents of one range,
and no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved

#: Leading bits of the hash that name a range.
RANGE_BITS = 10
LOWEST = -(1 << 63)


def text_form(text: str = "text") -> Column:
    """Domain by form: ``note`` below 1,000 characters, ``article`` below 10,000, else ``long``; null texts are notes."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("long")


def estimated_tokens(text: str = "text") -> Column:
    """A token per four bytes begun; none for null and empty texts."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """``nodes`` (weight, capacity, budget of the parent) with ``share``: the node's part of the budget.

    All nodes get the same amount per weight, but those that this would overfill, which get their
    capacity.  Ordered by capacity per weight, these come first.
    """
    siblings = Window.partitionBy(*parents).orderBy((F.col("capacity") / F.col("weight")), "node")
    before = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy(*parents)
    full = F.col("before") + F.col("capacity") / F.col("weight") * F.col("weight_left") <= F.col("budget")
    level = (F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(everyone)) / F.sum(
        F.when(F.col("full"), 0.0).otherwise(F.col("weight"))
    ).over(everyone)
    return (
        nodes.withColumn("before", before).withColumn("weight_left", weight_left).withColumn("full", full)
        .withColumn("share", F.when(F.col("full"), F.col("capacity")).otherwise(level * F.col("weight")))
        .drop("before", "weight_left", "full")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float | None, epochs: int, flatten: float, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Token budget of each leaf: ``leaves`` has the ``levels`` and ``tokens``."""
    total = F.lit(float(budget)) if budget is not None else F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double")
    shares = None
    for depth, level in enumerate(levels):
        path = levels[: depth + 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens")).where("tokens > 0")
        weight = F.pow("tokens", F.lit(flatten))
        for value, given in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, F.lit(float(given))).otherwise(weight)
        nodes = nodes.withColumns({"weight": weight, "capacity": F.col("tokens") * epochs, "node": F.col(level)})
        nodes = nodes.withColumn("budget", total) if shares is None else nodes.join(shares, levels[:depth])
        shares = share_out(nodes, levels[:depth] or [F.lit(0)]).select(*path, F.col("share").alias("budget"), F.col("tokens").alias("available"))
        if depth < len(levels) - 1:
            shares = shares.drop("available")
    return shares


def mixed(
    docs: DataFrame,
    domain: Column | None = None,
    tokens: Column | None = None,
    budget: float | None = None,
    epochs: int = 4,
    flatten: float = 0.7,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    seed: int = 1,
) -> DataFrame:
    """Rows of ``docs`` as the mixture takes them, with ``domain``, ``tokens`` and ``epoch`` (from 0).

    ``budget`` is the size of the mixture in tokens, by default that of ``docs``, and ``epochs`` how often
    a document may come at most.  A node weighs its tokens to the power ``flatten``, which lifts
    small languages and sources, unless ``weights`` names it: ``{"lang": {"en": 3.0}}`` (above 0, relative
    to its siblings').  Documents are taken whole: the one that crosses a leaf's budget is taken if that
    brings the leaf closer to it, so a leaf is off by half of that document (with its repeated rows) at most.

    Null languages and sources form nodes of their own.  Rows without tokens can't fill a budget and are
    left out.  Repeated rows are taken or left together.  Other columns are carried along, but for
    those that have the new columns' names.
    """
    levels = ["domain", "lang", "source"]
    kept = [c for c in docs.columns if c not in ("domain", "tokens", "epoch")]
    rows = docs.select(
        *kept, (text_form() if domain is None else domain).alias("domain"), (estimated_tokens() if tokens is None else tokens).alias("tokens")
    )
    content = F.xxhash64("doc_id", "text")
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    items = saved(rows.where("tokens > 0").select(*named, "tokens", content.alias("content")))

    leaves = saved(items.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    plan = saved(
        leaf_budgets(leaves, levels, budget, epochs, flatten, weights or {})
        .withColumn("whole", F.floor(F.col("budget") / F.col("available") + 1e-9))
        .select(*levels, "whole", F.greatest(F.col("budget") - F.col("whole") * F.col("available"), F.lit(0.0)).alias("rest"))
    )
    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("content"))
    ordered = items.join(plan, levels).withColumn("order", order).withColumn("range", F.shiftright("order", 64 - RANGE_BITS))
    per_range = saved(ordered.groupBy(*levels, "range", "rest").agg(F.sum("tokens").alias("tokens")))
    so_far = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("range"))
    last_range = (
        per_range.withColumn("after", so_far).where("after > rest")
        .groupBy(*levels).agg(F.min_by(F.struct("range", (F.col("after") - F.col("tokens")).alias("before")), "range").alias("last"))
        .select(*levels, "last.*")
    )
    last_range = saved(last_range)
    running = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("order"))
    within = (
        ordered.join(last_range, [*levels, "range"]).groupBy(*levels, "order", "before", "rest").agg(F.sum("tokens").alias("tokens"))
        .withColumn("after", running + F.col("before"))
        .where("after - tokens / 2 < rest").groupBy(*levels).agg(F.max("order").alias("within"))
    )
    ends = saved(
        plan.join(last_range, levels, "left").join(within, levels, "left")
        # Nothing of the last range fits: all before it is taken.
        .withColumn("below", F.when(F.col("range").isNull(), F.lit(LOWEST)).otherwise(F.shiftleft("range", 64 - RANGE_BITS)))
        .select(*[F.col(c).alias(f"leaf_{c}") for c in levels], "whole", "below", "within")
    )
    leaf = [F.coalesce(F.col(c).cast("string"), F.lit("")) == F.col(f"leaf_{c}") for c in levels]
    place = F.xxhash64(F.lit(seed), F.col("whole"), content)
    taken = F.col("whole") + F.when((place < F.col("below")) | (place <= F.col("within")), 1).otherwise(0)
    return (
        rows.where("tokens > 0").join(ends, leaf).withColumn("taken", taken).where("taken > 0")
        .select(*kept, "domain", "tokens", F.explode(F.sequence(F.lit(0), (F.col("taken") - 1).cast("int"))).alias("epoch"))
    )
