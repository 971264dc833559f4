"""How overdue orders are at month ends, and how they move between bands.

An order's band changes with time alone: an instalment that nobody pays gets older every month without a ledger row.
So ledger rows are first reduced to one per instalment and month, each instalment's debt then lasts until its next such
row, and an order's state at every month end follows from the months in which something was owed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, month_ends
from ledgerwise.functions.products import product_of
from ledgerwise.session import shuffle_partitions
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

FIRST_MONTH_END, LAST_MONTH_END = "2022-12-31", "2025-05-31"
WRITTEN_OFF = "WRITTEN OFF"
ROLL_COLUMNS = (
    "month_end date, product string, currency string, from_band string, to_band string, orders bigint, balance decimal(38,2)"
)


def owed_change() -> Column:
    """What a ledger row adds to its instalment's debt."""
    amount = (
        F.when(F.col("event_type").isin("INVOICED", "OVERAGE"), F.col("amount_invoiced"))
        .when(F.col("event_type") == "PAYMENT", -F.col("amount_paid"))
        .when(F.col("event_type") == "REFUNDED", -F.col("refunded_before_payment"))
        .when(F.col("event_type") == "Write Off", -F.col("amount_written_off"))
    )
    return F.coalesce(amount, F.lit(0))


def band(days: Column) -> Column:
    """Band of days past due; not due yet, or nothing owed, is CURRENT."""
    return (
        F.when(days > 90, "91+").when(days > 60, "61-90").when(days > 30, "31-60").when(days > 0, "1-30").otherwise("CURRENT")
    )


def month_number(first: str) -> Column:
    """Months from the month end ``first`` to that of a ledger row; 0 for all earlier rows."""
    return F.greatest(F.months_between(F.last_day("event_date"), F.lit(first).cast("date")).cast("int"), F.lit(0))


def order_months(ledger: DataFrame, first: str, last: str | dt.date) -> DataFrame:
    """Per order: ``since`` and ``written_off`` (month numbers from 0 at ``first``, up to the month of ``last``; NULL if never), and ``owed``.

    ``owed`` maps the months in which a ledger row came or something was owed to (balance, due): the sum
    of the order's positive instalments at that month end and their earliest due date.

    All steps after the first sum need an order's rows together, so these are shuffled once, by order.  Each task then does
    several steps at once and holds about twice as much per row, hence the doubled number of partitions.
    """
    months = len(month_ends(first, last))
    changes = (
        ledger.filter(F.col("instalment_id").isNotNull())
        .withColumn("month", month_number(first))
        .filter(F.col("month") < months)
        .groupBy("order_id", "instalment_id", "month")
        .agg(
            F.sum(owed_change()).alias("change"),
            F.min("due_date").alias("due"),
            F.max(F.when(F.col("event_type") == "Write Off", True)).alias("written_off"),
        )
        .repartition(2 * shuffle_partitions(ledger.sparkSession), "order_id")
    )
    by_month = Window.partitionBy("order_id", "instalment_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    lasting = changes.select(
        "order_id",
        "month",
        F.sum("change").over(so_far).alias("debt"),
        F.min("due").over(so_far).alias("due"),
        "written_off",
        (F.coalesce(F.lead("month").over(by_month), F.lit(months)) - 1).alias("until"),
    )
    owing = F.col("debt") > 0
    at_month = F.explode(F.sequence("month", F.when(owing, F.col("until")).otherwise(F.col("month"))))
    per_month = (
        lasting.withColumn("at", at_month)
        .groupBy("order_id", "at")
        .agg(
            F.coalesce(F.sum(F.when(owing, F.col("debt"))), F.lit(0)).cast("decimal(38,2)").alias("balance"),
            F.min(F.when(owing, F.col("due"))).alias("due"),
            F.min(F.when(F.col("written_off"), F.col("month"))).alias("written_off"),
        )
    )
    # At most one entry per month.
    return per_month.groupBy("order_id").agg(
        F.min("at").alias("since"),
        F.min("written_off").alias("written_off"),
        F.map_from_entries(F.collect_list(F.struct("at", F.struct("balance", "due")))).alias("owed"),
    )


def band_at(month: Column, first: str) -> Column:
    """Band of an ``order_months`` row at a month end."""
    month_end = F.last_day(F.add_months(F.lit(first).cast("date"), month))
    due = F.try_element_at("owed", month)["due"]
    return F.when(F.col("written_off") <= month, WRITTEN_OFF).otherwise(band(F.date_diff(month_end, due)))


def delinquency_roll_rates(
    orders: DataFrame, ledger: DataFrame, first: str = FIRST_MONTH_END, last: str = LAST_MONTH_END
) -> DataFrame:
    """Orders and their balance per band at each month end and band at the next one.

    ``first`` and ``last`` are month ends; an order counts from the month of its first ledger row.
    """
    starts = len(month_ends(first, last))
    months = order_months(ledger, first, as_date(last) + dt.timedelta(days=1))
    moves = (
        orders.select("order_id", product_of().alias("product"), "currency")
        .join(months.filter(F.col("since") < starts), "order_id")
        .withColumn("month", F.explode(F.sequence("since", F.lit(starts - 1))))
        .select(
            F.last_day(F.add_months(F.lit(first).cast("date"), F.col("month"))).alias("month_end"),
            "product",
            "currency",
            band_at(F.col("month"), first).alias("from_band"),
            band_at(F.col("month") + 1, first).alias("to_band"),
            F.coalesce(F.try_element_at("owed", "month")["balance"], F.lit(0)).alias("balance"),
        )
    )
    keys = ["month_end", "product", "currency", "from_band", "to_band"]
    return conform(moves.groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("balance").alias("balance")), ROLL_COLUMNS)


def delinquency_roll_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return delinquency_roll_rates(t.credit_orders, t.instalment_events)


DELINQUENCY_ROLL_RATES_SQL = """
WITH ends AS (
  SELECT last_day(m) AS m, last_day(m + INTERVAL 1 MONTH) AS next_m
  FROM (SELECT unnest(generate_series(DATE '2022-12-01', DATE '2025-05-01', INTERVAL 1 MONTH)) AS m)),
dates AS (SELECT m AS d FROM ends UNION SELECT next_m FROM ends),
instalments AS (
  SELECT d.d, e.order_id, e.instalment_id, min(e.due_date) AS due, bool_or(e.event_type = 'Write Off') AS off,
         sum(coalesce(CASE WHEN e.event_type IN ('INVOICED', 'OVERAGE') THEN e.amount_invoiced
                           WHEN e.event_type = 'PAYMENT' THEN -e.amount_paid
                           WHEN e.event_type = 'REFUNDED' THEN -e.refunded_before_payment
                           WHEN e.event_type = 'Write Off' THEN -e.amount_written_off END, 0)) AS owes
  FROM dates d JOIN instalment_events e ON e.event_date <= d.d AND e.instalment_id IS NOT NULL GROUP BY ALL),
states AS (
  SELECT d, order_id, coalesce(sum(owes) FILTER (WHERE owes > 0), 0) AS balance, bool_or(off) AS off,
         date_diff('day', min(due) FILTER (WHERE owes > 0), d) AS late
  FROM instalments GROUP BY d, order_id),
banded AS (
  SELECT d, order_id, balance, CASE WHEN off THEN 'WRITTEN OFF' WHEN late > 90 THEN '91+' WHEN late > 60 THEN '61-90'
    WHEN late > 30 THEN '31-60' WHEN late > 0 THEN '1-30' ELSE 'CURRENT' END AS band FROM states)
SELECT CAST(n.m AS DATE) AS month_end,
       CASE WHEN o.payment_type = 'PCL' THEN 'PCL' WHEN o.source IN ('ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE') THEN 'ANYWHERE_CARD'
            WHEN o.payment_type IS NOT NULL AND o.source IS NOT NULL THEN 'BNPL' END AS product,
       o.currency, a.band AS from_band, b.band AS to_band, count(*) AS orders, CAST(sum(a.balance) AS DECIMAL(38,2)) AS balance
FROM ends n JOIN banded a ON a.d = n.m JOIN banded b ON b.d = n.next_m AND b.order_id = a.order_id
JOIN credit_orders o ON o.order_id = a.order_id
GROUP BY ALL
"""
