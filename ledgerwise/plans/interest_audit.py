"""Interest that monthly loans were charged against what they may be charged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.asof import with_latest_version
from ledgerwise.plans.compliance import servicemember_relief
from ledgerwise.plans.loan_keys import loan_order_pairs
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

AUDIT_COLUMNS = (
    "loan_id string, days bigint, unrated_days bigint, charged_interest decimal(38,6), "
    "expected_interest decimal(38,6), difference decimal(38,6)"
)
RELIEF_COLUMNS = (
    "order_id bigint, loan_id string, charged_interest decimal(38,6), allowed_interest decimal(38,6), refund_due decimal(38,6)"
)
#: Yearly interest that servicemembers may be charged at most.
RELIEF_CAP = "0.06"


def one_day_of(yearly: Column) -> Column:
    """A 365th of an exact sum of yearly interest, rounded half up to 6 decimals.

    The quotient has 12 decimals; it can't lie so close to a half that the first rounding moves it there.
    """
    return F.round(yearly.cast("decimal(30,8)") / F.lit(365), 6)


def interest_charge_audit(accruals: DataFrame, loan_events: DataFrame) -> DataFrame:
    """Per loan: interest charged on its accrual rows and what the rate in force at each of them allows."""
    zero = F.lit(0).cast("decimal(38,8)")
    rows = accruals.dropDuplicates(["row_id"]).groupBy("loan_id", "event_epoch_s").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("outstanding_principal").cast("decimal(24,2)").alias("principal"),
        F.sum("single_day_interest").alias("charged"),
    )
    rates = loan_events.groupBy("loan_id", "event_epoch_s").agg(F.max("target_apr").alias("rate"))
    rated = with_latest_version(rows, rates, "loan_id", "event_epoch_s", ["rate"])
    has_rate = F.col("rate").isNotNull()
    sums = rated.groupBy("loan_id").agg(
        F.sum("days").alias("days"),
        F.sum(F.when(has_rate, 0).otherwise(F.col("days"))).alias("unrated_days"),
        F.coalesce(F.sum(F.when(has_rate, F.col("charged"))), zero).alias("charged_interest"),
        one_day_of(F.coalesce(F.sum(F.when(has_rate, F.col("principal") * F.col("rate"))), zero)).alias("expected_interest"),
    )
    return conform(sums.withColumn("difference", F.col("charged_interest") - F.col("expected_interest")), AUDIT_COLUMNS)


def servicemember_interest_refunds(
    relief: DataFrame, loan_events: DataFrame, accruals: DataFrame, cap: str = RELIEF_CAP
) -> DataFrame:
    """Interest above ``cap`` a year on the loans of orders whose relief was applied.

    ``relief`` holds the relief notes (order_id, note).
    """
    applied = relief.filter(F.col("note").contains("applied")).select("order_id")
    loans = loan_order_pairs(loan_events, applied)
    charged = (
        accruals.join(loans.select("loan_id").distinct(), "loan_id", "left_semi")
        .dropDuplicates(["row_id"])
        .groupBy("loan_id")
        .agg(
            F.coalesce(F.sum("single_day_interest"), F.lit(0)).alias("charged_interest"),
            one_day_of(F.sum("outstanding_principal").cast("decimal(24,2)") * F.lit(cap).cast("decimal(9,6)")).alias("allowed_interest"),
        )
    )
    due = F.greatest(F.col("charged_interest") - F.col("allowed_interest"), F.lit(0))
    return conform(loans.join(charged, "loan_id").withColumn("refund_due", due), RELIEF_COLUMNS)


def interest_charge_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return interest_charge_audit(t.loan_accruals, t.loan_events)


def servicemember_interest_refunds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    relief = servicemember_relief(t.order_notes, t.credit_orders, t.consumers, t.support_tickets)
    return servicemember_interest_refunds(relief, t.loan_events, t.loan_accruals)


# Interest is a whole number of millionths here, since DuckDB divides decimals as doubles.
_MILLIONTHS = "CAST(sign({n}) * ((2 * abs({n}) + 36500) // 73000) AS DECIMAL(31,0)) * CAST(0.000001 AS DECIMAL(7,6))"

INTEREST_CHARGE_AUDIT_SQL = f"""
WITH rated AS (
  SELECT a.row_id, a.loan_id, a.outstanding_principal AS principal, coalesce(a.single_day_interest, 0) AS interest,
         (SELECT max(v.target_apr) FROM loan_events v WHERE v.loan_id = a.loan_id AND v.event_epoch_s =
           (SELECT max(w.event_epoch_s) FROM loan_events w WHERE w.loan_id = a.loan_id AND w.event_epoch_s <= a.event_epoch_s)) AS rate
  FROM (SELECT DISTINCT ON (row_id) * FROM loan_accruals) a),
sums AS (
  SELECT loan_id, count(*) AS days, count(*) FILTER (WHERE rate IS NULL) AS unrated_days,
         coalesce(sum(interest) FILTER (WHERE rate IS NOT NULL), 0) AS charged,
         CAST(coalesce(sum(CAST(principal * 100 AS HUGEINT) * CAST(rate * 1000000 AS HUGEINT)), 0) AS HUGEINT) AS n
  FROM rated GROUP BY loan_id)
SELECT loan_id, days, unrated_days, CAST(charged AS DECIMAL(38,6)) AS charged_interest,
       CAST({_MILLIONTHS.format(n="n")} AS DECIMAL(38,6)) AS expected_interest,
       CAST(charged - {_MILLIONTHS.format(n="n")} AS DECIMAL(38,6)) AS difference
FROM sums
"""

SERVICEMEMBER_INTEREST_REFUNDS_SQL = f"""
WITH relieved AS (
  SELECT DISTINCT o.order_id FROM order_notes n JOIN credit_orders o ON n.order_id = o.order_id
  JOIN consumers c ON o.consumer_id = c.consumer_id
  WHERE n.note LIKE '%SCRA Status%' AND n.note LIKE '%applied%' AND o.payment_type = 'PCL' AND c.country_code = 'US'),
loans AS (
  SELECT DISTINCT r.order_id, e.loan_id FROM relieved r JOIN loan_events e ON try_cast(trim(e.external_ref) AS BIGINT) = r.order_id),
sums AS (
  SELECT loan_id, sum(coalesce(single_day_interest, 0)) AS charged, CAST(sum(CAST(outstanding_principal * 100 AS HUGEINT)) * 60000 AS HUGEINT) AS n
  FROM (SELECT DISTINCT ON (row_id) * FROM loan_accruals) GROUP BY loan_id),
due AS (SELECT loan_id, charged, {_MILLIONTHS.format(n="n")} AS allowed FROM sums)
SELECT l.order_id, l.loan_id, CAST(charged AS DECIMAL(38,6)) AS charged_interest, CAST(allowed AS DECIMAL(38,6)) AS allowed_interest,
       CAST(greatest(charged - allowed, 0) AS DECIMAL(38,6)) AS refund_due
FROM loans l JOIN due d ON l.loan_id = d.loan_id
"""
