"""Connected components by repeated contraction.

In each round every vertex moves to the neighbour (or itself) with the lowest random
priority, and the edges move with their ends.  Linked vertices stay linked, so each
component shrinks by a constant share until one vertex is left.  Minimums combine
before the shuffle, and joins read saved tables, so that adaptive execution can split
a vertex with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.storage import saved


def component_labels(edges: DataFrame) -> DataFrame:
    """(vertex, label) for every vertex of ``edges`` (two long columns ``a``, ``b``).

    Vertices get equal labels exactly when edges connect them; a label is some vertex of
    the component.  Nulls and loops are ignored, repeated edges count once, and without
    edges the result is empty.
    """
    edges = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels, turn = None, 0
    while labels is None or not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))

        def ranked(column, turn=turn):
            return F.struct(F.xxhash64(column, F.lit(turn)).alias("priority"), F.col(column).alias("vertex"))

        moves = saved(
            ends.groupBy("a").agg(F.min(ranked("b")).alias("best"))
            .select(F.col("a").alias("vertex"), F.least("best", ranked("a"))["vertex"].alias("label"))
        )
        if labels is None:
            labels = moves
        else:
            labels = saved(
                labels.join(moves.select(F.col("vertex").alias("label"), F.col("label").alias("moved")), "label", "left")
                .select("vertex", F.coalesce("moved", "label").alias("label"))
            )
        edges = saved(
            edges.join(moves.select(F.col("vertex").alias("a"), F.col("label").alias("new_a")), "a")
            .join(moves.select(F.col("vertex").alias("b"), F.col("label").alias("new_b")), "b")
            .where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
            .distinct()
        )
        turn += 1
    return labels
