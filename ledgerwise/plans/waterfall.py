"""Payments against the instalments that they should have paid, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators.waterfall import pay_in_order
from ledgerwise.session import wide_shuffle
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

CHECK_COLUMNS = (
    "order_id bigint, payment_id bigint, instalment_id bigint, expected_amt decimal(38,2), actual_amt decimal(38,2), matched boolean"
)
CLEARING_COLUMNS = (
    "consumer_id bigint, currency string, payment_id bigint, order_id bigint, instalment_id bigint, applied_amt decimal(38,2)"
)


def _amount(types: tuple[str, ...], column: str):
    return F.coalesce(F.sum(F.when(F.col("event_type").isin(*types), F.col(column))), F.lit(0))


def payment_waterfall_check(ledger: DataFrame) -> DataFrame:
    """What each payment should have paid of each instalment, and what it was booked to.

    Exactly repeated ledger rows count once.  Money beyond all instalments, and payments below zero, are expected on none.
    """
    assigned = ledger.filter(F.col("instalment_id").isNotNull())
    rows = assigned.repartition(wide_shuffle(ledger.sparkSession), "order_id", "instalment_id").distinct()
    charge = _amount(("INVOICED", "OVERAGE"), "amount_invoiced") - _amount(("REFUNDED",), "refunded_before_payment")
    charges = rows.groupBy("order_id", "instalment_id").agg(charge.alias("amount"), F.min("due_date").alias("due"))
    booked = (
        rows.filter((F.col("event_type") == "PAYMENT") & F.col("payment_id").isNotNull())
        .groupBy("order_id", "payment_id", "instalment_id")
        .agg(F.coalesce(F.sum("amount_paid"), F.lit(0)).alias("actual"), F.min("event_date").alias("day"))
    )
    payments = booked.groupBy("order_id", "payment_id").agg(F.sum("actual").alias("amount"), F.min("day").alias("day"))
    paid = pay_in_order(
        charges.withColumn("debt", F.col("instalment_id")),
        payments.withColumn("payment", F.col("payment_id")),
        ["order_id"],
        [F.col("due").asc_nulls_last(), F.col("instalment_id")],
        [F.col("day"), F.col("payment_id")],
    )
    nothing = F.lit(0).cast("decimal(38,2)")
    expected = paid.select("order_id", F.col("payment").alias("payment_id"), F.col("debt").alias("instalment_id"), F.col("applied").alias("expected"), nothing.alias("actual"))
    negative = payments.filter(F.col("amount") < 0).select(
        "order_id", "payment_id", F.lit(None).cast("bigint").alias("instalment_id"), F.col("amount").alias("expected"), nothing.alias("actual")
    )
    actual = booked.select("order_id", "payment_id", "instalment_id", nothing.alias("expected"), "actual")
    both = (
        expected.unionByName(negative).unionByName(actual)
        .groupBy("order_id", "payment_id", "instalment_id")
        .agg(F.sum("expected").alias("expected_amt"), F.sum("actual").alias("actual_amt"))
        .filter((F.col("expected_amt") != 0) | (F.col("actual_amt") != 0))
    )
    return conform(both.withColumn("matched", F.col("expected_amt") == F.col("actual_amt")), CHECK_COLUMNS)


def suspense_clearing(ledger: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """How payments without an instalment would pay their payers' own debts, oldest first.

    What is left of a payment has a row without an order.
    """
    rows = ledger.distinct()
    unassigned = (
        rows.filter((F.col("event_type") == "PAYMENT") & F.col("instalment_id").isNull() & F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.coalesce(F.sum("amount_paid"), F.lit(0)).alias("amount"), F.min("event_date").alias("day"))
        .join(payments.filter(F.col("status") == "Successful").select("payment_id", "consumer_id", "currency"), "payment_id")
        .withColumn("payment", F.col("payment_id"))
    )
    payers = unassigned.filter(F.col("amount") > 0).select("consumer_id").distinct()
    own = orders.select("order_id", "consumer_id", "currency").join(payers, "consumer_id", "left_semi")
    owed = (
        _amount(("INVOICED", "OVERAGE"), "amount_invoiced") - _amount(("PAYMENT",), "amount_paid")
        - _amount(("REFUNDED",), "refunded_before_payment") - _amount(("Write Off",), "amount_written_off")
    )
    debts = (
        rows.filter(F.col("instalment_id").isNotNull())
        .groupBy("order_id", "instalment_id")
        .agg(owed.alias("amount"), F.min("due_date").alias("due"))
        .join(own.filter(F.col("currency").isNotNull()), "order_id")
        .withColumn("debt", F.struct("order_id", "instalment_id"))
    )
    paid = pay_in_order(
        debts, unassigned, ["consumer_id", "currency"],
        [F.col("due").asc_nulls_last(), F.col("order_id"), F.col("instalment_id")], [F.col("day"), F.col("payment_id")],
    )
    return conform(paid.select("*", F.col("payment").alias("payment_id"), "debt.*", F.col("applied").alias("applied_amt")), CLEARING_COLUMNS)


def payment_waterfall_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_waterfall_check(Tables(spark, source_dir).instalment_events)


def suspense_clearing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return suspense_clearing(t.instalment_events, t.payments, t.credit_orders)


_OVERLAP = "least(d.upto, p.upto) - greatest(d.upto - d.amount, p.upto - p.amount)"

PAYMENT_WATERFALL_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM instalment_events WHERE instalment_id IS NOT NULL),
debts AS (
  SELECT *, sum(amount) OVER (PARTITION BY order_id ORDER BY due NULLS LAST, instalment_id) AS upto FROM (
    SELECT order_id, instalment_id, min(due_date) AS due,
           greatest(coalesce(sum(amount_invoiced) FILTER (WHERE event_type IN ('INVOICED', 'OVERAGE')), 0)
             - coalesce(sum(refunded_before_payment) FILTER (WHERE event_type = 'REFUNDED'), 0), 0) AS amount
    FROM r GROUP BY order_id, instalment_id)),
booked AS (
  SELECT order_id, payment_id, instalment_id, coalesce(sum(amount_paid), 0) AS actual, min(event_date) AS day
  FROM r WHERE event_type = 'PAYMENT' AND payment_id IS NOT NULL GROUP BY ALL),
totals AS (SELECT order_id, payment_id, sum(actual) AS amount, min(day) AS day FROM booked GROUP BY ALL),
pays AS (SELECT *, sum(amount) OVER (PARTITION BY order_id ORDER BY day, payment_id) AS upto FROM totals WHERE amount > 0),
filled AS (
  SELECT p.order_id, p.payment_id, d.instalment_id, {_OVERLAP} AS expected
  FROM pays p JOIN debts d ON p.order_id = d.order_id WHERE {_OVERLAP} > 0),
expected AS (
  SELECT * FROM filled
  UNION ALL
  SELECT t.order_id, t.payment_id, NULL, t.amount - coalesce(f.paid, 0)
  FROM totals t LEFT JOIN (SELECT order_id, payment_id, sum(expected) AS paid FROM filled GROUP BY ALL) f
    ON t.order_id = f.order_id AND t.payment_id = f.payment_id),
merged AS (
  SELECT order_id, payment_id, instalment_id, sum(e) AS e, sum(a) AS a FROM (
    SELECT order_id, payment_id, instalment_id, expected AS e, 0 AS a FROM expected
    UNION ALL SELECT order_id, payment_id, instalment_id, 0, actual FROM booked) GROUP BY ALL)
SELECT order_id, payment_id, instalment_id, CAST(e AS DECIMAL(38,2)) AS expected_amt, CAST(a AS DECIMAL(38,2)) AS actual_amt, e = a AS matched
FROM merged WHERE e <> 0 OR a <> 0
"""

SUSPENSE_CLEARING_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM instalment_events),
pays AS (
  SELECT *, sum(amount) OVER (PARTITION BY consumer_id, currency ORDER BY day, payment_id) AS upto FROM (
    SELECT r.payment_id, q.consumer_id, q.currency, coalesce(sum(r.amount_paid), 0) AS amount, min(r.event_date) AS day
    FROM r JOIN payments q ON r.payment_id = q.payment_id AND q.status = 'Successful'
    WHERE r.event_type = 'PAYMENT' AND r.instalment_id IS NULL GROUP BY ALL) WHERE amount > 0),
debts AS (
  SELECT *, sum(amount) OVER (PARTITION BY consumer_id, currency ORDER BY due NULLS LAST, order_id, instalment_id) AS upto FROM (
    SELECT r.order_id, r.instalment_id, o.consumer_id, o.currency, min(r.due_date) AS due,
           sum(coalesce(CASE WHEN event_type IN ('INVOICED', 'OVERAGE') THEN amount_invoiced WHEN event_type = 'PAYMENT' THEN -amount_paid
             WHEN event_type = 'REFUNDED' THEN -refunded_before_payment WHEN event_type = 'Write Off' THEN -amount_written_off END, 0)) AS amount
    FROM r JOIN credit_orders o ON r.order_id = o.order_id WHERE r.instalment_id IS NOT NULL GROUP BY ALL) WHERE amount > 0),
filled AS (
  SELECT p.consumer_id, p.currency, p.payment_id, d.order_id, d.instalment_id, {_OVERLAP} AS applied
  FROM pays p JOIN debts d ON p.consumer_id = d.consumer_id AND p.currency = d.currency WHERE {_OVERLAP} > 0)
SELECT consumer_id, currency, payment_id, order_id, instalment_id, CAST(applied AS DECIMAL(38,2)) AS applied_amt FROM filled
UNION ALL
SELECT p.consumer_id, p.currency, p.payment_id, NULL, NULL, CAST(p.amount - coalesce(sum(f.applied), 0) AS DECIMAL(38,2))
FROM pays p LEFT JOIN filled f ON p.payment_id = f.payment_id GROUP BY p.consumer_id, p.currency, p.payment_id, p.amount
HAVING p.amount - coalesce(sum(f.applied), 0) > 0
"""
