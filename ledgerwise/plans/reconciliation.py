"""Reconciling refunds between the order ledger and the loan ledger.

For every monthly-loan order, refunds booked on the order ledger should equal
the unreversed refund principal booked on its loan(s).  Both sides are reduced
to one row per order with partially aggregated sums before they meet in a
single full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.plans.loan_keys import loan_order_pairs
from ledgerwise.plans.loan_tracing import allocation_total
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

RECONCILIATION_COLUMNS = (
    "order_id bigint, ledger_refund decimal(38,2), loan_refund decimal(38,2), loan_after decimal(38,2), "
    "matched boolean"
)


def refund_breakdown_reconciliation(
    ledger: DataFrame, orders: DataFrame, loan_events: DataFrame, loan_payments: DataFrame
) -> DataFrame:
    """Per monthly-loan order: ledger refunds vs loan refunds, and whether they match."""
    loans = orders.filter(F.col("payment_type") == "PCL").select("order_id")
    ledger_side = (
        ledger.filter(F.col("event_type") == "REFUNDED")
        .groupBy("order_id")
        .agg(
            F.sum(
                F.coalesce("refunded_before_payment", F.lit(0)) + F.coalesce("refunded_after_payment", F.lit(0))
            ).alias("ledger_refund")
        )
        .join(loans, "order_id", "left_semi")
    )
    reversed_ids = loan_payments.filter(F.col("type") == "REVERSAL").select("loan_payment_id").distinct()
    refunds = (
        loan_payments.filter(F.col("type") == "REFUND")
        .join(reversed_ids, "loan_payment_id", "left_anti")
        .select("loan_id", "principal", "allocations")
    )
    # Allocation totals are summed inside each payment row, so one aggregate per
    # loan gives both sums without exploding the allocation arrays.
    per_loan = refunds.groupBy("loan_id").agg(
        F.sum("principal").alias("loan_refund"),
        F.sum(allocation_total("principal") + allocation_total("interest")).alias("loan_after"),
    )
    loan_side = (
        per_loan.join(loan_order_pairs(loan_events), "loan_id")
        .join(loans, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum("loan_refund").alias("loan_refund"), F.sum("loan_after").alias("loan_after"))
    )
    zero = F.lit(0)
    both = (
        ledger_side.join(loan_side, "order_id", "full")
        .withColumn("ledger_refund", F.coalesce("ledger_refund", zero))
        .withColumn("loan_refund", F.coalesce("loan_refund", zero))
        .withColumn("loan_after", F.coalesce("loan_after", zero))
        .filter((F.col("ledger_refund") != 0) | (F.col("loan_refund") != 0) | (F.col("loan_after") != 0))
        .withColumn("matched", F.col("ledger_refund") == F.col("loan_refund"))
    )
    return conform(both, RECONCILIATION_COLUMNS)


def refund_breakdown_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return refund_breakdown_reconciliation(t.instalment_events, t.credit_orders, t.loan_events, t.loan_payments)


REFUND_BREAKDOWN_RECONCILIATION_SQL = """
WITH pcl AS (SELECT order_id FROM credit_orders WHERE payment_type = 'PCL'),
l AS (
  SELECT order_id, sum(coalesce(refunded_before_payment, 0) + coalesce(refunded_after_payment, 0)) AS ledger_refund
  FROM instalment_events WHERE event_type = 'REFUNDED' AND order_id IN (SELECT order_id FROM pcl) GROUP BY 1),
pairs AS (SELECT DISTINCT loan_id, try_cast(trim(external_ref) AS BIGINT) AS order_id FROM loan_events
          WHERE try_cast(trim(external_ref) AS BIGINT) IS NOT NULL),
r AS (SELECT * FROM loan_payments WHERE type = 'REFUND'
      AND loan_payment_id NOT IN (SELECT loan_payment_id FROM loan_payments WHERE type = 'REVERSAL')),
lp AS (
  SELECT p.order_id, sum(r.principal) AS loan_refund FROM r JOIN pairs p ON r.loan_id = p.loan_id
  WHERE p.order_id IN (SELECT order_id FROM pcl) GROUP BY 1),
la AS (
  SELECT p.order_id, sum(coalesce(x.a.principal, 0) + coalesce(x.a.interest, 0)) AS loan_after
  FROM (SELECT loan_id, unnest(allocations) AS a FROM r) x JOIN pairs p ON x.loan_id = p.loan_id
  WHERE p.order_id IN (SELECT order_id FROM pcl) GROUP BY 1),
keys AS (SELECT order_id FROM l UNION SELECT order_id FROM lp UNION SELECT order_id FROM la)
SELECT k.order_id, CAST(coalesce(l.ledger_refund, 0) AS DECIMAL(38,2)) AS ledger_refund,
       CAST(coalesce(lp.loan_refund, 0) AS DECIMAL(38,2)) AS loan_refund,
       CAST(coalesce(la.loan_after, 0) AS DECIMAL(38,2)) AS loan_after,
       coalesce(l.ledger_refund, 0) = coalesce(lp.loan_refund, 0) AS matched
FROM keys k LEFT JOIN l ON k.order_id = l.order_id LEFT JOIN lp ON k.order_id = lp.order_id
LEFT JOIN la ON k.order_id = la.order_id
WHERE coalesce(l.ledger_refund, 0) <> 0 OR coalesce(lp.loan_refund, 0) <> 0 OR coalesce(la.loan_after, 0) <> 0
"""
