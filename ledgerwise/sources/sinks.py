"""Stored report tables.

A stored table is a folder holding one sub-folder per committed run,
``version-<time>-<id>``.  Each run writes a fresh version with Spark's file
committer, which publishes the ``_SUCCESS`` marker only after every task's
output is in place.  Readers take the newest version that has the marker, so:

* a re-run replaces the table (readers never see two runs appended), and
* a run that stops part-way leaves no partial table: its version has no marker
  and the previous version stays current.

Old versions are kept; removing them is a retention decision for the storage
owner, not for the reports.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerwise.session import output_root

VERSION_PREFIX = "version-"


def new_version_path(spark: SparkSession, target: str) -> str:
    """A version later than the committed ones, also where this machine's clock is behind."""
    newest = current_version(spark, target)
    last = int(newest.rsplit(VERSION_PREFIX, 1)[1].split("-")[0]) if newest else 0
    stamp = f"{max(time.time_ns(), last + 1):020d}"
    return f"{target.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def commit_table(df: DataFrame, target: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table at ``target``."""
    path = new_version_path(df.sparkSession, target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_parts(spark: SparkSession, written: str, column: str, targets: dict[str, str]) -> dict[str, str]:
    """Make each part of a version just ``written`` by ``column`` the new version of a table of its own.

    Returns the version's path per value of ``column``, in the order of ``targets``; a part without rows becomes an
    empty version.  The folders are moved, not written again.
    """
    published = {}
    for value, target in targets.items():
        path = new_version_path(spark, target)
        jvm, fs, version = _hadoop_fs(spark, path)
        part = jvm.org.apache.hadoop.fs.Path(f"{written}/{column}={value}")
        fs.mkdirs(version.getParent())
        if not (fs.rename(part, version) if fs.exists(part) else fs.mkdirs(version)):
            raise OSError(f"could not move {part} to {path}")
        fs.create(jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")).close()
        published[value] = path
    return published


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(conf), jpath


def committed_versions(spark: SparkSession, target: str, after: str = "") -> Iterator[str]:
    """Paths of a stored table's committed versions, newest first, back to the version at path ``after``."""
    jvm, fs, root = _hadoop_fs(spark, target)
    if not fs.exists(root):
        return
    folders = {s.getPath().getName(): s.getPath() for s in fs.listStatus(root) if s.isDirectory()}
    oldest = after.rsplit("/", 1)[-1]
    for name in sorted((n for n in folders if n.startswith(VERSION_PREFIX) and n > oldest), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(folders[name], "_SUCCESS")):
            yield folders[name].toString()


def current_version(spark: SparkSession, target: str) -> str | None:
    """Path of the newest committed version of a stored table, or None."""
    return next(committed_versions(spark, target), None)


def read_version(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows of one committed version; a known schema spares Spark the footer-reading job."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_committed(spark: SparkSession, target: str) -> DataFrame:
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return read_version(spark, path)


def report_target(spark: SparkSession, table: str) -> str:
    return f"{output_root(spark)}/{table}"


def store_report(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Commit ``df`` as the new version of report ``table`` and return the stored rows."""
    path = commit_table(df, report_target(spark, table), partition_by)
    return read_version(spark, path, df.schema)


def staged(df: DataFrame) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and read it from there.

    Steps that repeat until nothing changes use it: each starts from stored rows, so a lost
    executor never repeats earlier steps.  The folder's owner decides how long the tables stay.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/staged"
    path = f"{root.rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def kept(df: DataFrame) -> Iterator[DataFrame]:
    """Keep an intermediate result for the reports of one run, and release it after them."""
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield stored
    finally:
        stored.unpersist()
