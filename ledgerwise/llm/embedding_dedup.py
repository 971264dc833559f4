"""Near-duplicate embeddings by products of int8 tiles with exact error bounds.

Equal vectors are one point with many ids.  Points of a label are dealt into tiles, and each pair of
tiles is compared once.  The tiles hold unit vectors rounded to 8 bits with the length of
what rounding took away.  From it follows how far a rounded product can be from the true
cosine, so only pairs that might reach the threshold are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.components import component_labels
from ledgerwise.llm.storage import saved

TILE_ROWS = 1024


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 with a scale each, and an upper bound of each rounding error's length."""
    scale = np.maximum(np.abs(vectors).max(axis=1), 1e-300) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1) * (1 + 1e-9) + 1e-12


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` (doubles, neither zero) whose cosine is at least ``threshold``."""
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    # Products of bytes are whole numbers that floats add up exactly, for up to 1,040 components.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    rough = (qa.astype(exact) @ qb.astype(exact).T) * sa[:, None] * sb
    # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|, and |a'| <= 1 + |a - a'|.
    i, j = np.nonzero(rough + ea[:, None] + (1 + ea[:, None]) * eb >= threshold)
    sure = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[sure], j[sure]


def embedding_groups(vectors: DataFrame, threshold: float = 0.93, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked when their labels are equal and their cosine is at least ``threshold`` (above 0).
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest vec_id that links
    reach, and ``kept`` marks the vector that has it.

    Vectors that are null or zero, hold null or non-finite components or have no label link with nothing,
    nor do vectors of different lengths.  Exactly repeated rows count as one vector.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    rows = saved(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").distinct())
    usable = (
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    size = F.size("embedding")
    points = saved(
        rows.where(F.coalesce(usable, F.lit(False)))
        .groupBy(F.struct("label", size.alias("size")).alias("kind"), "embedding")
        .agg(F.min("vec_id").alias("point"), F.count("*").alias("copies"))
    )
    tiles_of = saved(points.groupBy("kind").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")))
    tiles = saved(
        points.join(tiles_of, "kind").withColumn("tile", F.pmod(F.xxhash64("point"), F.col("tiles")).cast("int"))
        .groupBy("kind", "tile", "tiles")
        .agg(F.sort_array(F.collect_list(F.struct("point", "copies", "embedding"))).alias("rows"))
        .select("kind", "tile", "tiles", "rows.point", "rows.copies", F.flatten("rows.embedding").alias("values"))
    )
    left = tiles.select("kind", "tile", "point", "copies", "values", F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("other"))
    right = tiles.select("kind", F.col("tile").alias("other"), *(F.col(c).alias(f"{c}_2") for c in ("point", "copies", "values")))
    # Neighbouring pairs of large tiles would fill a task, so they are spread evenly.
    pairs = left.join(right, ["kind", "other"]).drop("kind")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, ids_2, copies_2 = (batch.column(c)[row].values.to_numpy() for c in ("point", "copies", "point_2", "copies_2"))
                a, b = (batch.column(c)[row].values.to_numpy().reshape(len(n), -1) for c, n in (("values", ids), ("values_2", ids_2)))
                i, j = close_pairs(a, b, threshold)
                if batch.column("tile")[row].as_py() == batch.column("other")[row].as_py():
                    i, j = i[i < j], j[i < j]
                yield _links(ids, copies, ids_2, copies_2, i, j)

    links = saved(pairs.mapInArrow(compare, "point long, links long, partner long"))
    linked = links.where("links > 0").groupBy("point").agg(F.sum("links").alias("links"))
    labels = component_labels(links.where("partner is not null").select(F.col("point").alias("a"), F.col("partner").alias("b")))
    grouped = saved(
        points.select("kind", "embedding", "point", "copies").join(linked, "point", "left")
        .join(labels.withColumnRenamed("vertex", "point"), "point", "left")
        .select("point", F.coalesce("label", "point").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "kind", "embedding")
    )
    smallest = saved(grouped.groupBy("group").agg(F.min("point").alias("component_id")))
    named = saved(grouped.join(smallest, "group").select("kind.label", "embedding", "n_links", "component_id"))
    return rows.join(named, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").cast("long").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links(ids, copies, ids_2, copies_2, i, j) -> pa.RecordBatch:
    """Each point's number of links in a pair of tiles, and one partner each that connect what is linked."""
    count = np.bincount(i, copies_2[j], len(ids)).astype(np.int64)
    count_2 = np.bincount(j, copies[i], len(ids_2)).astype(np.int64)
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    a, b = [], []
    for x, y in zip(ids[i].tolist(), ids_2[j].tolist()):
        if (u := find(x)) != (v := find(y)):
            root[v] = u
            a.append(x)
            b.append(y)
    some, some_2 = np.flatnonzero(count), np.flatnonzero(count_2)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([ids[some], ids_2[some_2], np.array(a, np.int64)])),
            pa.array(np.concatenate([count[some], count_2[some_2], np.zeros(len(a), np.int64)])),
            pa.array([None] * (len(some) + len(some_2)) + b, pa.int64()),
        ],
        ["point", "links", "partner"],
    )
