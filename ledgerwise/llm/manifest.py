"""Merkle manifest of a corpus: one digest for all documents, and a proof for each.

The documents of a language are the leaves of a tree, eight nodes to a run, and so are the languages' top
nodes.  Each node is stored as a record from its digest to its children's.  Proofs are read off
from the root downwards: requests for leaves below one node travel together, the next digit of a leaf's rank
picks a child, and the digests of the others are what its proof needs at that level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved

#: Nodes in a run; ranks are read as numbers to this base.
RUN = 8


def digest_of(*columns: Column | str) -> Column:
    """SHA-256 of the values, each with its length in UTF-8 bytes before it, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


@dataclass
class Tree:
    """Leaves (group, place, digest and others) of one tree per group, the nodes of each level above, and the top nodes."""

    leaves: DataFrame
    levels: list[DataFrame]  # (group, place, digest, size, children) from the lowest up
    tops: DataFrame  # (group, digest, height)


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 in ``order`` within ``group``, and ``size``, the rows of the group.

    Tasks sort ranges of all rows, so a group may be of any size.
    """
    sorted_rows = saved(
        rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
        .withColumns({"_at": F.monotonically_increasing_id(), "_task": F.spark_partition_id()})
    )
    ranges = sorted_rows.groupBy("group", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    # A row per group and task.
    earlier = Window.partitionBy("group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranges.select(
        "group", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_base"),
        F.sum("_n").over(Window.partitionBy("group")).alias("size"),
    )
    return sorted_rows.join(bases, ["group", "_task"]).withColumn("place", F.col("_at") + F.col("_base")).drop("_at", "_task", "_base")


def grown(leaves: DataFrame) -> Tree:
    """The trees over ``leaves`` (group, place, size, digest and others), level by level."""
    nodes, levels = leaves.select("group", "place", "digest", "size"), []
    largest = leaves.agg(F.max("size")).first()[0] or 0
    tops = nodes.where("size = 1").select("group", "digest", F.lit(0).alias("height"))
    while largest > 1:
        runs = nodes.where("size > 1").groupBy("group", F.expr(f"place div {RUN}").alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"), F.expr(f"(any_value(size) + {RUN - 1}) div {RUN}").alias("size")
        )
        children = F.col("run.digest")
        nodes = saved(runs.select("group", "place", F.sha2(F.array_join(children, ""), 256).alias("digest"), "size", children.alias("children")))
        levels.append(nodes)
        tops = tops.union(nodes.where("size = 1").select("group", "digest", F.lit(len(levels))))
        largest = -(-largest // RUN)
    return Tree(leaves, levels, tops)


def _others(children: Column, digit: Column) -> Column:
    """What stands before and after a child in its run."""
    before, after = F.slice(children, F.lit(1), digit), F.slice(children, digit + 2, F.lit(RUN))
    return F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))


def descended(tree: Tree, starts: DataFrame, asked: DataFrame | None = None) -> DataFrame:
    """The leaves of ``tree`` with ``path``: each level's other digests, from the leaf up.

    ``starts`` (group, above and others) has the path above each group's top node, from the root down; its other columns
    are carried along.  With ``asked`` (group, place) only these leaves are looked up.
    """
    leaves = tree.leaves if asked is None else tree.leaves.join(asked.distinct(), ["group", "place"], "left_semi")
    tops, carried = tree.tops.join(starts, "group"), [c for c in starts.columns if c != "above"]
    lone = tops.where("height = 0").select(*carried, F.lit(0).cast("long").alias("place"), "above", F.lit(None).cast("array<string>").alias("children"))
    reached, runs = None, lone
    for height in range(len(tree.levels), 0, -1):
        begun = tops.where(F.col("height") == height).select(*carried, F.lit(0).cast("long").alias("place"), "digest", "above")
        reached = begun if reached is None else reached.unionByName(begun)
        if asked is not None:
            wanted = asked.select("group", F.expr(f"place div {RUN ** height}").alias("place")).distinct()
            reached = reached.join(wanted, ["group", "place"], "left_semi")
        # Equal digests have equal children.
        records = tree.levels[height - 1].groupBy("digest").agg(F.any_value("children").alias("children"))
        opened = reached.join(records, "digest")
        if height == 1:
            runs = runs.unionByName(opened.drop("digest"))
        else:
            child = opened.select("*", F.posexplode("children").alias("digit", "child"))
            reached = child.select(
                *carried, (F.col("place") * RUN + F.col("digit")).alias("place"), F.col("child").alias("digest"),
                F.concat("above", _others(F.col("children"), F.col("digit"))).alias("above"),
            )
    run = runs.withColumnRenamed("place", "run")
    own = F.when(F.col("children").isNull(), F.col("above")).otherwise(
        F.concat("above", _others(F.col("children"), (F.col("place") % RUN).cast("int")))
    )
    return (
        leaves.withColumn("run", F.expr(f"place div {RUN}")).join(run, ["group", "run"])
        .withColumn("path", F.reverse(own)).drop("run", "above", "children")
    )


@dataclass
class Manifest:
    """A tree per language over documents, and one over the languages."""

    documents: Tree
    languages: Tree

    @property
    def root(self) -> str | None:
        """The corpus digest; None without documents."""
        top = self.languages.tops.first()
        return top and top["digest"]


def manifest(docs: DataFrame, carried: list[str] = ()) -> Manifest:
    """Build and store the trees over ``docs`` (doc_id, source, lang, n_chars, text).

    Leaves stand in order of doc_id, null first, and repeated ids in order of their digests; each row is a
    leaf.  Languages stand in bytewise order, null first.  The columns ``carried`` are kept beside the leaves, all others ignored.
    """
    leaves = saved(docs.select(
        # Null comes before every text.
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("group"), "doc_id",
        digest_of("doc_id", "source", "lang", "n_chars", "text").alias("digest"), *carried, F.monotonically_increasing_id().alias("_row"),
    ))
    documents = grown(saved(ranked(leaves, ["doc_id", "digest", "_row"]).drop("_row")))
    languages = documents.tops.select(F.lit("").alias("group"), F.col("group").alias("language"), "digest")
    return Manifest(documents, grown(saved(ranked(languages, ["language"]))))


def proofs(of: Manifest, asked: DataFrame | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, path and carried columns) for every document, or for those whose doc_id is in ``asked``.

    ``path`` holds, from the leaf up, what stands before and after the document's node in each run.
    """
    root = of.languages.tops.select("group", F.col("digest").alias("root"), F.array().cast("array<struct<before: string, after: string>>").alias("above"))
    languages = descended(of.languages, root).select(F.col("language").alias("group"), F.col("digest").alias("subroot"), "root", F.reverse("path").alias("above"))
    places = None
    if asked is not None:
        places = saved(of.documents.leaves.join(asked.select("doc_id").distinct(), "doc_id", "left_semi").select("group", "place"))
    return descended(of.documents, languages, places).withColumnRenamed("digest", "leaf").drop("group", "place", "size")


def path_digest(path: str) -> Column:
    """SHA-256 of all digests in a path, in its order."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def folded(leaf: Column, path: str) -> Column:
    """The root that follows from a leaf's digest and a path; the corpus's own only for its own documents."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))
