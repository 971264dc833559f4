"""Spark session defaults for the reports.

The settings favour large inputs: adaptive query execution re-plans joins and
coalesces shuffle partitions at run time, skewed join partitions are split,
and broadcasts are limited to small sides whose size Spark has measured.
"""

from __future__ import annotations

import os

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings every report relies on.  Time zone: all timestamps in the tables are
# zone-less (TIMESTAMP_NTZ) and zone conversions name their zones explicitly, so
# results do not depend on the session zone; UTC keeps printed values honest.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Sizing for cluster runs over very large inputs.  Shuffles start with many
# partitions and adaptive execution merges them to the advisory size, because
# it can merge small partitions but cannot split large ones (other than skewed
# join partitions).  Values the launcher already set are kept.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerwise",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the report defaults.

    ``master`` is only needed outside a cluster launcher, e.g. ``local[8]``.
    Without it the session is taken to run on a cluster and also gets
    ``CLUSTER_CONF`` for every key the launcher left unset.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(BASE_CONF)
    if master:
        builder = builder.master(master)
    else:
        launched = SparkConf()
        conf.update({k: v for k, v in CLUSTER_CONF.items() if not launched.contains(k)})
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Partitions of a shuffle before adaptive execution merges any."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


LEAST_PARTITIONS = 256


def wide_shuffle(spark: SparkSession) -> int:
    """Partitions for a shuffle whose tasks hold their rows in several hash tables and sorts at once.

    Adaptive execution merges other shuffles into a few partitions of about the advisory size, which is
    counted compressed.  It leaves a shuffle alone whose number of partitions is given.
    """
    return max(LEAST_PARTITIONS, shuffle_partitions(spark))


def output_root(spark: SparkSession) -> str:
    """Folder under which stored report tables are committed.

    ``ledgerwise.output.dir`` wins; otherwise the session's warehouse folder.
    """
    root = spark.conf.get("ledgerwise.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None) or os.path.abspath("spark-warehouse")
        root = root.rstrip("/") + "/ledgerwise"
    return root
