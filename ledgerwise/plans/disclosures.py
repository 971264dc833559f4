"""Yearly percentage rates that borrowers were told, against what their payment schedules cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.rates import monthly_rate
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

CHECK_COLUMNS = "loan_id string, disclosed_apr decimal(9,6), computed_apr decimal(38,6), accurate boolean"
#: An eighth of a percentage point.
TOLERANCE = "0.00125"


def apr_disclosure_check(loan_events: DataFrame, instalments: DataFrame, tolerance: str = TOLERANCE) -> DataFrame:
    """Each loan's disclosed yearly rate, the one its first payment schedule gives, and whether they agree.

    A loan without an amount lent or without payments, or with a negative payment or one before the first month, has no
    computed rate.  Payments are summed per month before they come together, so a loan has one value per month of its term.
    """
    first = F.max(F.struct(-F.col("event_epoch_s"), F.col("effective_apr"), F.col("originated_principal")))
    loans = loan_events.groupBy("loan_id").agg(first.alias("first")).select(
        "loan_id", F.col("first.effective_apr").alias("disclosed_apr"), F.col("first.originated_principal").alias("lent")
    )
    paid = F.coalesce(F.col("principal"), F.lit(0)) + F.coalesce(F.col("interest"), F.lit(0))
    due = instalments.groupBy("loan_instalment_id").agg(
        F.min(F.struct("event_epoch_s", "row_id", "loan_id", "sequence", paid.alias("paid"))).alias("first")
    )
    schedules = (
        due.select("first.*")
        .groupBy("loan_id", "sequence")
        .agg(F.sum("paid").alias("paid"), F.min("paid").alias("least"))
        .groupBy("loan_id")
        .agg(
            F.collect_list(F.when(F.col("paid") > 0, F.struct("sequence", "paid"))).alias("schedule"),
            ((F.min("sequence") >= 1) & (F.min("least") >= 0)).alias("usable"),
        )
    )
    lent = F.col("lent").cast("double")
    shares = F.transform(
        "schedule", lambda p: F.struct(p["sequence"].alias("month"), (p["paid"].cast("double") / lent).alias("share"))
    )
    # 12 decimals first: what is left of a double's error must not decide how a half is rounded.
    yearly = F.round((12 * monthly_rate(F.col("shares"))).cast("decimal(38,12)"), 6)
    checked = (
        loans.join(schedules, "loan_id", "left")
        .withColumn("shares", F.when(F.col("usable") & (F.col("lent") > 0), shares))
        .withColumn("computed_apr", yearly.cast("decimal(38,6)"))
    )
    off = F.abs(F.col("disclosed_apr") - F.col("computed_apr"))
    return conform(checked.withColumn("accurate", off <= F.lit(tolerance).cast("decimal(9,6)")), CHECK_COLUMNS)


def apr_disclosure_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return apr_disclosure_check(t.loan_events, t.loan_instalment_events)
