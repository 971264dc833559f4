"""Monthly account statements of consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

LAST_MONTH = "2025-06-01"
STATEMENT_COLUMNS = (
    "consumer_id bigint, currency string, month date, opening_balance decimal(38,2), charges decimal(38,2), payments decimal(38,2), "
    "refunds decimal(38,2), written_off decimal(38,2), closing_balance decimal(38,2)"
)
#: Statement column: the ledger rows that it sums and their amount.
MOVEMENTS = {
    "charges": (("INVOICED", "OVERAGE", "LATE_FEE"), "amount_invoiced"),
    "payments": (("PAYMENT", "LATE_FEE_PAYMENT"), "amount_paid"),
    "refunds": (("REFUNDED",), "refunded_before_payment"),
    "written_off": (("Write Off",), "amount_written_off"),
}


def consumer_statements(orders: DataFrame, ledger: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """What each consumer owed, was charged and paid per month and currency, up to the month that starts on ``last_month``.

    A month without ledger rows has a statement while a balance stands.  The ledger is summed per order and month
    before it meets the orders, and balances run over one row per consumer, currency and month.
    """
    last = F.lit(last_month).cast("date")
    types = [t for kinds, _ in MOVEMENTS.values() for t in kinds]
    zero = F.lit(0).cast("decimal(38,2)")
    by_order = (
        ledger.filter(F.col("instalment_id").isNotNull() & F.col("event_type").isin(types) & (F.col("event_date") <= F.last_day(last)))
        .groupBy("order_id", F.trunc("event_date", "month").alias("month"))
        .agg(*[F.sum(F.when(F.col("event_type").isin(*kinds), F.col(amount))).alias(name) for name, (kinds, amount) in MOVEMENTS.items()])
    )
    active = (
        by_order.join(orders.select("order_id", "consumer_id", "currency"), "order_id")
        .groupBy("consumer_id", "currency", "month")
        .agg(*[F.coalesce(F.sum(name), zero).cast("decimal(38,2)").alias(name) for name in MOVEMENTS])
    )
    change = (F.col("charges") - F.col("payments") - F.col("refunds") - F.col("written_off")).cast("decimal(28,2)")
    by_month = Window.partitionBy("consumer_id", "currency").orderBy("month")
    balances = active.withColumns({
        "change": change,
        "closing": F.sum(change).over(by_month.rowsBetween(Window.unboundedPreceding, 0)),
        "until": F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last),
    })
    stands = F.when(F.col("closing") != 0, F.col("until")).otherwise(F.col("month"))
    monthly = balances.withColumn("at", F.explode(F.sequence("month", stands, F.expr("INTERVAL 1 MONTH"))))
    moved = F.col("at") == F.col("month")
    return conform(
        monthly.select(
            "consumer_id",
            "currency",
            F.col("at").alias("month"),
            F.when(moved, F.col("closing") - F.col("change")).otherwise(F.col("closing")).alias("opening_balance"),
            *[F.when(moved, F.col(name)).otherwise(zero).alias(name) for name in MOVEMENTS],
            F.col("closing").alias("closing_balance"),
        ),
        STATEMENT_COLUMNS,
    )


def consumer_statements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return consumer_statements(t.credit_orders, t.instalment_events)


CONSUMER_STATEMENTS_SQL = """
WITH rows AS (
  SELECT o.consumer_id, o.currency, date_trunc('month', e.event_date) AS month,
         CASE WHEN event_type IN ('INVOICED', 'OVERAGE', 'LATE_FEE') THEN coalesce(amount_invoiced, 0) ELSE 0 END AS charged,
         CASE WHEN event_type IN ('PAYMENT', 'LATE_FEE_PAYMENT') THEN coalesce(amount_paid, 0) ELSE 0 END AS paid,
         CASE WHEN event_type = 'REFUNDED' THEN coalesce(refunded_before_payment, 0) ELSE 0 END AS refunded,
         CASE WHEN event_type = 'Write Off' THEN coalesce(amount_written_off, 0) ELSE 0 END AS lost
  FROM instalment_events e JOIN credit_orders o ON o.order_id = e.order_id
  WHERE e.instalment_id IS NOT NULL AND e.event_date <= DATE '2025-06-30'
    AND event_type IN ('INVOICED', 'OVERAGE', 'LATE_FEE', 'PAYMENT', 'LATE_FEE_PAYMENT', 'REFUNDED', 'Write Off')),
months AS (
  SELECT consumer_id, currency, unnest(generate_series(min(month), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS month
  FROM rows GROUP BY consumer_id, currency),
sums AS (
  SELECT m.consumer_id, m.currency, m.month, count(r.month) AS n, coalesce(sum(charged), 0) AS charged, coalesce(sum(paid), 0) AS paid,
         coalesce(sum(refunded), 0) AS refunded, coalesce(sum(lost), 0) AS lost
  FROM months m LEFT JOIN rows r ON r.consumer_id = m.consumer_id AND r.currency IS NOT DISTINCT FROM m.currency AND r.month = m.month
  GROUP BY ALL),
running AS (
  SELECT *, sum(charged - paid - refunded - lost) OVER (PARTITION BY consumer_id, currency ORDER BY month) AS closing FROM sums)
SELECT consumer_id, currency, CAST(month AS DATE) AS month, CAST(closing - (charged - paid - refunded - lost) AS DECIMAL(38,2)) AS opening_balance,
       CAST(charged AS DECIMAL(38,2)) AS charges, CAST(paid AS DECIMAL(38,2)) AS payments, CAST(refunded AS DECIMAL(38,2)) AS refunds,
       CAST(lost AS DECIMAL(38,2)) AS written_off, CAST(closing AS DECIMAL(38,2)) AS closing_balance
FROM running WHERE n > 0 OR closing <> 0
"""
