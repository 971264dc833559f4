"""Allowance for credit losses, from what balances like today's lost in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, month_ends
from ledgerwise.functions.products import product_of
from ledgerwise.plans.delinquency import WRITTEN_OFF, band_at, month_number, order_months
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

AS_OF = "2025-05-31"
FIRST_PAST, LAST_PAST = "2022-12-31", "2024-05-31"
#: Months after a month end in which write-offs count as its losses.
HORIZON = 12
ALLOWANCE_COLUMNS = (
    "product string, currency string, band string, orders bigint, balance decimal(38,2), loss_rate double, allowance double"
)


def credit_loss_allowance(
    orders: DataFrame, ledger: DataFrame, as_of: str = AS_OF, first: str = FIRST_PAST, last: str = LAST_PAST
) -> DataFrame:
    """Balance per product, currency and days-past-due band at ``as_of``, and the part of it that is likely to be lost.

    The loss rate is the share of such balances at the month ends from ``first`` to ``last`` that was written off within a
    year.  All dates are month ends.  An order's months and its write-offs come together as one row before they are compared.
    """
    past, now = len(month_ends(first, last)), len(month_ends(first, as_of)) - 1
    states = order_months(ledger, first, max(as_date(as_of), as_date(last)))
    month = month_number(first)
    losses = (
        ledger.filter(F.col("instalment_id").isNotNull() & (F.col("event_type") == "Write Off") & (month > 0) & (month < past + HORIZON))
        .groupBy("order_id", month.alias("month"))
        .agg(F.coalesce(F.sum("amount_written_off"), F.lit(0)).cast("decimal(28,2)").alias("lost"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("month", "lost")).alias("losses"))
    )

    def within_a_year(total, loss):
        counts = (loss["month"] > F.col("at")) & (loss["month"] <= F.col("at") + HORIZON)
        return (total + F.when(counts, loss["lost"]).otherwise(F.lit(0))).cast("decimal(38,2)")

    zero = F.lit(0).cast("decimal(38,2)")
    month_list = F.array(*[F.lit(m) for m in sorted({*range(past), now})])
    at_months = (
        orders.select("order_id", product_of().alias("product"), "currency")
        .join(states, "order_id")
        .join(losses, "order_id", "left")
        .withColumn("at", F.explode(F.filter(month_list, lambda m: m >= F.col("since"))))
        .select(
            "product",
            "currency",
            "at",
            band_at(F.col("at"), first).alias("band"),
            F.coalesce(F.try_element_at("owed", "at")["balance"], zero).alias("owes"),
            F.coalesce(F.aggregate("losses", zero, within_a_year), zero).alias("lost"),
        )
        .filter(F.col("band") != WRITTEN_OFF)
    )
    is_now, is_past = F.col("at") == now, F.col("at") < past
    sums = at_months.groupBy("product", "currency", "band").agg(
        F.count_if(is_now).alias("orders"),
        F.sum(F.when(is_now, F.col("owes"))).alias("balance"),
        F.sum(F.when(is_past, F.col("owes"))).cast("double").alias("past_balance"),
        F.sum(F.when(is_past, F.least(F.greatest("lost", zero), "owes"))).cast("double").alias("past_loss"),
    )
    rate = F.when(F.col("past_balance") > 0, F.col("past_loss") / F.col("past_balance"))
    result = sums.filter(F.col("orders") > 0).withColumn("loss_rate", rate)
    return conform(result.withColumn("allowance", F.col("balance").cast("double") * F.col("loss_rate")), ALLOWANCE_COLUMNS)


def credit_loss_allowance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return credit_loss_allowance(t.credit_orders, t.instalment_events)


CREDIT_LOSS_ALLOWANCE_SQL = """
WITH dates AS (
  SELECT last_day(m) AS d FROM (SELECT unnest(generate_series(DATE '2022-12-01', DATE '2024-05-01', INTERVAL 1 MONTH)) AS m)
  UNION ALL SELECT DATE '2025-05-31'),
instalments AS (
  SELECT d.d, e.order_id, e.instalment_id, min(e.due_date) AS due, bool_or(e.event_type = 'Write Off') AS off,
         sum(coalesce(CASE WHEN e.event_type IN ('INVOICED', 'OVERAGE') THEN e.amount_invoiced
                           WHEN e.event_type = 'PAYMENT' THEN -e.amount_paid
                           WHEN e.event_type = 'REFUNDED' THEN -e.refunded_before_payment
                           WHEN e.event_type = 'Write Off' THEN -e.amount_written_off END, 0)) AS owes
  FROM dates d JOIN instalment_events e ON e.event_date <= d.d AND e.instalment_id IS NOT NULL GROUP BY ALL),
states AS (
  SELECT d, order_id, coalesce(sum(owes) FILTER (WHERE owes > 0), 0) AS balance, date_diff('day', min(due) FILTER (WHERE owes > 0), d) AS late
  FROM instalments GROUP BY d, order_id HAVING NOT bool_or(off)),
lost AS (
  SELECT s.d, s.order_id, sum(e.amount_written_off) AS amount FROM states s JOIN instalment_events e
    ON e.order_id = s.order_id AND e.event_type = 'Write Off' AND e.instalment_id IS NOT NULL
    AND e.event_date > s.d AND e.event_date <= last_day(s.d + INTERVAL 12 MONTH) GROUP BY ALL),
banded AS (
  SELECT s.d = DATE '2025-05-31' AS today, s.balance, least(greatest(coalesce(l.amount, 0), 0), s.balance) AS loss, o.currency,
         CASE WHEN o.payment_type = 'PCL' THEN 'PCL' WHEN o.source IN ('ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE') THEN 'ANYWHERE_CARD'
              WHEN o.payment_type IS NOT NULL AND o.source IS NOT NULL THEN 'BNPL' END AS product,
         CASE WHEN late > 90 THEN '91+' WHEN late > 60 THEN '61-90' WHEN late > 30 THEN '31-60' WHEN late > 0 THEN '1-30' ELSE 'CURRENT' END AS band
  FROM states s JOIN credit_orders o ON o.order_id = s.order_id LEFT JOIN lost l ON l.order_id = s.order_id AND l.d = s.d),
sums AS (
  SELECT product, currency, band, count(*) FILTER (WHERE today) AS orders, CAST(sum(balance) FILTER (WHERE today) AS DECIMAL(38,2)) AS balance,
         CAST(sum(loss) FILTER (WHERE NOT today) AS DOUBLE) / nullif(CAST(sum(balance) FILTER (WHERE NOT today) AS DOUBLE), 0) AS loss_rate
  FROM banded GROUP BY product, currency, band)
SELECT *, CAST(balance AS DOUBLE) * loss_rate AS allowance FROM sums WHERE orders > 0
"""
