"""Intermediate tables in the folder that all executors share.

A table written there cuts the lineage, so a lost executor never repeats the work
above it.  Retention belongs to the owner of the folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new folder."""
    folder = spark.conf.get(CHECKPOINT_DIR, None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
        folder = "file://" + tempfile.mkdtemp(prefix="ledgerwise-")
        spark.conf.set(CHECKPOINT_DIR, folder)
    return folder


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it from there."""
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
