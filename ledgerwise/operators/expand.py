"""Turning counted copies back into rows, spread over many tasks.

Deduplicating steps count exact copies with a map-side combined aggregate.
When the copies have to come back as rows (numbered instalment rows,
quarantined duplicates), a single counted row can stand for a very large
number of them.  The count is first cut into chunks, the chunk rows (few and
small) are spread over the shuffle partitions, and each task then generates
only its chunks' rows - so no task generates an unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 1_000_000


def expand_copies(df: DataFrame, count_col: str, index_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """One row per copy: ``df`` repeated ``count_col`` times with ``index_col`` = 1..count.

    Counts up to ``chunk_rows`` (the usual case) expand where they are; only the
    rows with larger counts take the chunk-and-spread path, so the extra shuffle
    moves a handful of small rows.  ``count_col`` is dropped from the result.
    """
    count = F.col(count_col).cast("long")
    size = F.lit(chunk_rows).cast("long")
    small = df.filter(count <= size).withColumn(
        index_col, F.explode(F.sequence(F.lit(1).cast("long"), count))
    )
    chunks = df.filter(count > size).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((count - 1) / size).cast("long")))
    )
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in df.columns if c != count_col])
    first = F.col("_chunk") * size + 1
    last = F.least(count, (F.col("_chunk") + 1) * size)
    large = spread.withColumn(index_col, F.explode(F.sequence(first, last))).drop("_chunk")
    return small.unionByName(large).drop(count_col)
