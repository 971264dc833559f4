"""Ledger receivable of monthly-loan orders: at a date, per month end, and restated.

The receivable of an order at a date is

    invoiced (INVOICED, OVERAGE) - paid (PAYMENT) - refunds + interest refunds

over ledger rows dated on or before that date.  Refund rows count only when
they match a refund record on id, data region and date; refunds of type
``InterestAccrual`` are added back, refunds of any other known type are
subtracted, and refunds without a type count in neither term.

All three reports share one step, ``receivable_parts``, which reads the ledger once and
sums it per order, period and refund before any join, so an order with very many
rows reaches the joins as a few sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, month_ends
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

AS_OF = "2024-07-31"
INTEREST_REFUND = "InterestAccrual"

BALANCE_COLUMNS = "payment_type string, order_id bigint, order_date date, balance decimal(38,2)"
HISTORY_COLUMNS = "month_end date, order_id bigint, balance decimal(38,2)"
RESTATEMENT_COLUMNS = (
    "month_end date, order_id bigint, known_balance decimal(38,2), "
    "final_balance decimal(38,2), restated decimal(38,2)"
)


def receivable_parts(
    ledger: DataFrame,
    refunds: DataFrame,
    orders: DataFrame,
    country: str,
    as_of: str | dt.date,
    periods: dict[str, Column] | None = None,
) -> DataFrame:
    """Signed ``amount`` of the counted ledger rows of one country's monthly-loan orders.

    Rows are summed per order, refund and period; ``periods`` names the periods, each
    computed from a ledger row.  Missing amounts contribute 0, but their rows still count.
    """
    periods = periods or {}
    refunded = F.col("event_type") == "REFUNDED"
    parts = (
        ledger.filter(
            F.col("event_type").isin("INVOICED", "OVERAGE", "PAYMENT", "REFUNDED") & (F.col("event_date") <= as_date(as_of))
        )
        .select(
            "order_id",
            refunded.alias("refunded"),
            F.when(refunded, F.col("refund_id")).alias("refund_id"),
            # Rows that are no refunds match none; their order's id spreads them over the join's tasks.
            F.when(refunded, F.col("data_region")).otherwise(F.col("order_id").cast("string")).alias("refund_region"),
            F.when(refunded, F.col("event_date")).alias("refund_date"),
            F.when(refunded, F.col("refunded_before_payment"))
            .when(F.col("event_type") == "PAYMENT", -F.col("amount_paid"))
            .otherwise(F.col("amount_invoiced"))
            .alias("amount"),
            *[column.alias(name) for name, column in periods.items()],
        )
        .groupBy("order_id", "refunded", "refund_id", "refund_region", "refund_date", *periods)
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )
    loans = orders.filter((F.col("payment_type") == "PCL") & (F.col("country_code") == country)).select(
        "order_id", "payment_type", "order_date"
    )
    typed_refunds = refunds.filter(F.col("refund_type").isNotNull()).select(
        "refund_id", F.col("data_region").alias("refund_region"), F.col("created_date").alias("refund_date"), "refund_type"
    )
    subtracted = F.col("refunded") & (F.col("refund_type") != INTEREST_REFUND)
    return (
        parts.join(loans, "order_id")
        .join(typed_refunds, ["refund_id", "refund_region", "refund_date"], "left")
        .filter(~F.col("refunded") | F.col("refund_type").isNotNull())
        .select(
            "order_id", "payment_type", "order_date", *periods,
            F.when(subtracted, -F.col("amount")).otherwise(F.col("amount")).cast("decimal(28,2)").alias("amount"),
        )
    )


def receivable_balance(
    ledger: DataFrame,
    refunds: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date = AS_OF,
    country: str = "US",
) -> DataFrame:
    """Receivable of each US monthly-loan order at ``as_of`` (orders with a counted row)."""
    parts = receivable_parts(ledger, refunds, orders, country, as_of)
    return conform(
        parts.groupBy("order_id", "payment_type", "order_date").agg(F.sum("amount").alias("balance")), BALANCE_COLUMNS
    )


def running_balances(per_month: DataFrame, balances: dict[str, str]) -> DataFrame:
    """Running sums per order: ``balances`` maps each new column to the monthly amounts that it sums.

    ``next_end`` is the month end of the order's next row, up to which the sums hold.
    """
    months = Window.partitionBy("order_id").orderBy("month_end")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        "order_id",
        "month_end",
        F.lead("month_end").over(months).alias("next_end"),
        *[F.sum(amount).over(so_far).alias(name) for name, amount in balances.items()],
    )


def at_every_month_end(balances: DataFrame, last_end: dt.date) -> DataFrame:
    """``balances`` repeated for each month end at which they hold, up to ``last_end``."""
    until = F.coalesce(F.add_months(F.trunc("next_end", "month"), -1), F.trunc(F.lit(last_end), "month"))
    months = F.sequence(F.trunc("month_end", "month"), until, F.expr("INTERVAL 1 MONTH"))
    return balances.withColumn("month", F.explode(months)).withColumn("month_end", F.last_day("month"))


def receivable_balance_history(
    ledger: DataFrame,
    refunds: DataFrame,
    orders: DataFrame,
    first_month: str = "2023-01-01",
    last_month: str = "2025-06-01",
    country: str = "US",
) -> DataFrame:
    """Receivable of every order at each month end of the range, from its first counted row on.

    Equal, month by month, to ``receivable_balance(as_of=month_end)``.
    """
    ends = month_ends(first_month, last_month)
    month_end = F.greatest(F.last_day("event_date"), F.lit(ends[0]))
    parts = receivable_parts(ledger, refunds, orders, country, ends[-1], {"month_end": month_end})
    per_month = parts.groupBy("order_id", "month_end").agg(F.sum("amount").alias("change"))
    history = at_every_month_end(running_balances(per_month, {"balance": "change"}), ends[-1])
    return conform(history, HISTORY_COLUMNS)


def receivable_restatement(
    ledger: DataFrame,
    refunds: DataFrame,
    orders: DataFrame,
    first_month_end: str = "2023-01-31",
    last_month_end: str = "2025-05-31",
    country: str = "US",
) -> DataFrame:
    """Month-end receivables that changed because ledger rows arrived after the month closed.

    At month end M a row is *final* once its event date is on or before M and
    *known* once it had also arrived (loaded before M + 1 day, 00:00).  Each sum
    therefore starts counting in the final balance at the month end of its event
    date and in the known balance at the month end of the later of its event
    date and arrival date.
    """
    ends = month_ends(first_month_end, last_month_end)
    first_end, last_end = F.lit(ends[0]), ends[-1]
    arrived = F.greatest("event_date", F.to_date("loaded_ts"))
    periods = {
        "final_end": F.greatest(F.last_day("event_date"), first_end),
        "known_end": F.greatest(F.last_day(arrived), first_end),
    }
    parts = receivable_parts(ledger, refunds, orders, country, last_end, periods)
    none = F.lit(0).cast("decimal(28,2)")
    changes = F.array(
        F.struct(F.col("final_end").alias("month_end"), F.col("amount").alias("final"), none.alias("known")),
        F.struct(F.col("known_end").alias("month_end"), none.alias("final"), F.col("amount").alias("known")),
    )
    per_month = (
        parts.select("order_id", F.inline(changes))
        .filter(F.col("month_end") <= F.lit(last_end))
        .groupBy("order_id", "month_end")
        .agg(F.sum("final").alias("final"), F.sum("known").alias("known"))
    )
    both = running_balances(per_month, {"known_balance": "known", "final_balance": "final"})
    changed = both.filter(F.col("known_balance") != F.col("final_balance")).withColumn(
        "restated", F.col("final_balance") - F.col("known_balance")
    )
    return conform(at_every_month_end(changed, last_end), RESTATEMENT_COLUMNS)


def receivable_balance_job(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return receivable_balance(t.instalment_events, t.refunds, t.credit_orders, as_of=as_of)


def receivable_balance_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return receivable_balance_history(t.instalment_events, t.refunds, t.credit_orders)


def receivable_restatement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return receivable_restatement(t.instalment_events, t.refunds, t.credit_orders)


def _receivable_sql(as_of: str, extra_ledger_filter: str = "TRUE") -> str:
    """Reference SQL: two aggregates aligned by a full outer join, as analysts write it."""
    return f"""
WITH ledger AS (
  SELECT e.* FROM instalment_events e
  JOIN credit_orders o ON e.order_id = o.order_id
  WHERE e.event_date <= DATE '{as_of}' AND o.country_code = 'US' AND o.payment_type = 'PCL'
    AND {extra_ledger_filter}),
inv AS (
  SELECT order_id,
         sum(CASE WHEN event_type IN ('INVOICED', 'OVERAGE') THEN amount_invoiced END) AS invoiced,
         sum(CASE WHEN event_type = 'PAYMENT' THEN amount_paid END) AS paid
  FROM ledger WHERE event_type IN ('INVOICED', 'OVERAGE', 'PAYMENT') GROUP BY order_id),
ref AS (
  SELECT l.order_id,
         sum(CASE WHEN r.refund_type <> 'InterestAccrual' THEN l.refunded_before_payment END) AS refunded,
         sum(CASE WHEN r.refund_type = 'InterestAccrual' THEN l.refunded_before_payment END) AS interest_back
  FROM ledger l JOIN refunds r
    ON l.data_region = r.data_region AND l.event_date = r.created_date AND l.refund_id = r.refund_id
  WHERE l.event_type = 'REFUNDED' AND r.refund_type IS NOT NULL
  GROUP BY l.order_id)
SELECT o.payment_type, o.order_id, o.order_date,
       CAST(coalesce(inv.invoiced, 0) - coalesce(inv.paid, 0) - coalesce(ref.refunded, 0)
            + coalesce(ref.interest_back, 0) AS DECIMAL(38,2)) AS balance
FROM inv FULL OUTER JOIN ref ON inv.order_id = ref.order_id
JOIN credit_orders o ON o.order_id = coalesce(inv.order_id, ref.order_id)
"""


RECEIVABLE_BALANCE_SQL = _receivable_sql(AS_OF)

# Month by month: the single-date report evaluated at every month end of the range.
RECEIVABLE_BALANCE_HISTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{m}' AS month_end, order_id, balance FROM ({_receivable_sql(m.isoformat())})"
    for m in month_ends("2023-01-01", "2025-06-01")
)

RECEIVABLE_RESTATEMENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT DATE '{m}' AS month_end, coalesce(k.order_id, f.order_id) AS order_id,
       CAST(coalesce(k.balance, 0) AS DECIMAL(38,2)) AS known_balance,
       CAST(coalesce(f.balance, 0) AS DECIMAL(38,2)) AS final_balance,
       CAST(coalesce(f.balance, 0) - coalesce(k.balance, 0) AS DECIMAL(38,2)) AS restated
FROM ({_receivable_sql(m.isoformat(), f"e.loaded_ts < TIMESTAMP '{m + dt.timedelta(days=1)} 00:00:00'")}) k
FULL OUTER JOIN ({_receivable_sql(m.isoformat())}) f ON k.order_id = f.order_id
WHERE coalesce(k.balance, 0) <> coalesce(f.balance, 0)"""
    for m in month_ends("2023-01-31", "2025-05-31")
)
