"""Day and month calendars generated by Spark.

Calendars cover a parameter range, so their size is fixed by the caller
(a few thousand days at most) and they are safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, month_ends


def calendar_days(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day in ``[start, end]``: cal_date, month (first day), month_label."""
    lo, hi = as_date(start), as_date(end)
    n = (hi - lo).days + 1
    return (
        spark.range(max(n, 0), numPartitions=1)
        .select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("cal_date"))
        .withColumn("month", F.trunc("cal_date", "month"))
        .withColumn("month_label", F.date_format("cal_date", "MMM yyyy"))
    )


def calendar_months(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per month touching ``[start, end]``: month (first day), month_end, month_label."""
    ends = month_ends(start, end)
    rows = [(e.replace(day=1), e) for e in ends]
    return (
        spark.createDataFrame(rows, "month date, month_end date")
        .withColumn("month_label", F.date_format("month", "MMM yyyy"))
        .coalesce(1)
    )
