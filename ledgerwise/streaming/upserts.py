"""Running a stream into a stored result table.

Streams keep their running aggregates in Spark's state store (RocksDB, so
state may exceed memory) and emit, per micro-batch, the keys whose values
changed (``update`` output mode).  Each micro-batch appends just these rows to a
table of changes.  When a run has caught up, its changes are merged into the
result table once.  Changed rows hold the full current values, so a micro-batch
that is replayed after a failure changes nothing, and a run that stops half-way
leaves its changes for the next one to merge.

The stream's checkpoint lives beside its result table (one folder per source),
so progress and results move together: a restart resumes where the last
committed micro-batch ended, neither losing nor double-counting rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerwise.sources.sinks import commit_table, committed_versions, current_version, report_target

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Column of the changes that holds their micro-batch.
BATCH = "_batch"


def stream_root(spark: SparkSession, name: str, source_dir: str) -> str:
    """Folder of one stream over one source: ``table``, ``changes`` and ``_checkpoint`` inside."""
    source_key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{report_target(spark, name)}/{source_key}"


def use_rocksdb_state(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "HDFSBacked" in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    ):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def merge_changes(spark: SparkSession, root: str, keys: list[str]) -> str | None:
    """Merge the changes made since the current result table into a new version of it.

    The row of the latest micro-batch counts for each key (NULL keys match NULL).  Returns the
    table's current version, or None when the stream has written nothing yet.
    """
    current = current_version(spark, f"{root}/table")
    changes = list(committed_versions(spark, f"{root}/changes", after=current or ""))
    if not changes:
        return current
    rows = spark.read.parquet(*changes)
    if current:
        rows = rows.unionByName(spark.read.parquet(current).withColumn(BATCH, F.lit(-1).cast("long")))
    values = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("latest"))
    return commit_table(latest.select(*keys, "latest.*"), f"{root}/table")


def run_until_caught_up(
    spark: SparkSession, name: str, source_dir: str, updates: DataFrame, keys: list[str]
) -> str | None:
    """Process every file now in the source, then stop; returns the result table's current version.

    ``updates`` is a streaming DataFrame in update mode keyed by ``keys``.
    """
    root = stream_root(spark, name, source_dir)

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        commit_table(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{root}/changes")

    writer: DataStreamWriter = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .foreachBatch(append_changes)
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    return merge_changes(spark, root, keys)


def read_result(spark: SparkSession, path: str | None, empty: DataFrame) -> DataFrame:
    """The result table's version at ``path``, or ``empty`` when the stream has written nothing yet."""
    return spark.read.parquet(path) if path else empty
