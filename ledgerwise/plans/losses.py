"""Write-offs: monthly losses, and losses of each vintage of orders over time.

The ledger is the largest table.  All reports filter it to write-off rows
first (the filter reaches the Parquet scan), aggregate with map-side partial
aggregation, and only then touch the order table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date
from ledgerwise.functions.products import BNPL, is_product, product_of
from ledgerwise.operators.calendar import calendar_days, calendar_months
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.sinks import store_report
from ledgerwise.sources.tables import Tables

WRITE_OFF_START = "2022-01-01"
WRITE_OFF_END = "2024-07-31"
VINTAGES_UNTIL = "2025-06-01"
VINTAGE_COLUMNS = (
    "vintage date, product string, currency string, month_on_book int, orders bigint, originated_amt decimal(38,2), "
    "written_off_amt decimal(38,2), loss_rate double"
)


def write_off_monthly(
    ledger: DataFrame,
    orders: DataFrame,
    spark: SparkSession | None = None,
    product: str = BNPL,
    country: str = "US",
    start: str = WRITE_OFF_START,
    end: str = WRITE_OFF_END,
) -> DataFrame:
    """Amount written off and distinct orders written off per calendar month.

    Rows: ledger events of type ``Write Off`` from source ``Payment`` dated in
    ``[start, end]``, on orders of ``product`` in ``country`` (any status),
    matched on order id and partition region.  Days map to months through a day
    calendar and a month calendar covering exactly the range; their size is fixed
    by the parameters, so both are broadcast.
    """
    spark = spark or ledger.sparkSession
    lo, hi = as_date(start), as_date(end)
    write_offs = ledger.filter(
        (F.col("event_type") == "Write Off")
        & (F.col("event_source") == "Payment")
        & F.col("event_date").between(lo, hi)
    ).select("order_id", "part_region", "event_date", "amount_written_off")
    eligible = orders.filter((F.col("country_code") == country) & is_product(product)).select(
        "order_id", "part_region"
    )
    days = calendar_days(spark, lo, hi).select(F.col("cal_date").alias("event_date"), "month")
    months = calendar_months(spark, lo, hi).select("month")
    monthly = (
        write_offs.join(eligible, ["order_id", "part_region"])
        .join(F.broadcast(days), "event_date")
        .groupBy("month")
        .agg(
            F.sum("amount_written_off").alias("written_off_amt"),
            F.count_distinct("order_id").alias("written_off_cnt"),
        )
    )
    return monthly.join(F.broadcast(months), "month").orderBy("month")


def write_off_orders_approx(ledger: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct written-off orders per month and partition region.

    Uses mergeable HLL sketches (``hll_sketch_agg``): each map task builds a
    small sketch per group and only sketches cross the network, so a hot month
    or region costs no more than any other.  Sketches count exactly while a group
    is small and keep about 1.6% standard error at ``lg_config_k`` = 12.
    The amount is an exact sum.
    """
    rows = ledger.filter(F.col("event_type") == "Write Off").select(
        F.trunc("event_date", "month").alias("month"), "part_region", "order_id", "amount_written_off"
    )
    return rows.groupBy("month", "part_region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).alias("approx_orders"),
        F.sum("amount_written_off").alias("written_off_amt"),
    )


def vintage_loss_curves(orders: DataFrame, ledger: DataFrame, last_month: str = VINTAGES_UNTIL) -> DataFrame:
    """Cumulative write-offs of each monthly vintage of approved orders, per product and currency.

    Every vintage has a row for each month on book from 0 to ``last_month`` (its first day), also where nothing was lost.
    """
    end = F.last_day(F.lit(as_date(last_month)))
    keys = ["vintage", "product", "currency"]
    placed = orders.filter((F.col("status") == "Approved") & (F.col("order_date") <= end)).select(
        "order_id", F.trunc("order_date", "month").alias("vintage"), product_of().alias("product"), "currency", "order_amt"
    )
    groups = placed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("order_amt"), F.lit(0)).alias("originated_amt")
    )
    losses = (
        ledger.filter((F.col("event_type") == "Write Off") & (F.col("event_date") <= end))
        .groupBy("order_id", F.trunc("event_date", "month").alias("lost_in"))
        .agg(F.sum("amount_written_off").alias("lost"))
        .join(placed, "order_id")
        # A loss dated before the vintage counts from its first month on.
        .withColumn("month_on_book", F.greatest(F.months_between("lost_in", "vintage").cast("int"), F.lit(0)))
        .groupBy(*keys, "month_on_book")
        .agg(F.sum("lost").alias("lost"))
    )
    # A row per vintage, product, currency and month: the calendar bounds them.
    age = F.months_between(F.trunc(end, "month"), "vintage").cast("int")
    rows = groups.withColumn("month_on_book", F.explode(F.sequence(F.lit(0), age))).alias("g")
    same = [F.col(f"g.{k}").eqNullSafe(F.col(f"l.{k}")) for k in [*keys, "month_on_book"]]
    so_far = Window.partitionBy(*keys).orderBy("month_on_book").rowsBetween(Window.unboundedPreceding, 0)
    curves = (
        rows.join(losses.alias("l"), same, "left")
        .select("g.*", "lost")
        .withColumn("written_off_amt", F.coalesce(F.sum("lost").over(so_far), F.lit(0)))
    )
    rate = F.col("written_off_amt").cast("double") / F.nullif(F.col("originated_amt").cast("double"), F.lit(0.0))
    return conform(curves.withColumn("loss_rate", rate), VINTAGE_COLUMNS)


def vintage_loss_curves_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return vintage_loss_curves(t.credit_orders, t.instalment_events)


def write_off_monthly_job(
    spark: SparkSession, source_dir: str, start: str = WRITE_OFF_START, end: str = WRITE_OFF_END
) -> DataFrame:
    """Monthly write-off report, committed as the ``write_off_monthly`` table."""
    t = Tables(spark, source_dir)
    report = write_off_monthly(t.instalment_events, t.credit_orders, spark, start=start, end=end)
    return store_report(spark, report.coalesce(1), "write_off_monthly").orderBy("month")


def write_off_orders_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_off_orders_approx(Tables(spark, source_dir).instalment_events)


WRITE_OFF_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', e.event_date) AS DATE) AS month,
       CAST(sum(e.amount_written_off) AS DECIMAL(28,2)) AS written_off_amt,
       count(DISTINCT e.order_id) AS written_off_cnt
FROM instalment_events e
JOIN credit_orders o ON e.order_id = o.order_id AND e.part_region = o.part_region
WHERE o.country_code = 'US'
  AND o.payment_type IS DISTINCT FROM 'PCL'
  AND o.source NOT IN ('ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE')
  AND o.payment_type IS NOT NULL AND o.source IS NOT NULL
  AND e.event_date BETWEEN DATE '2022-01-01' AND DATE '2024-07-31'
  AND e.event_type = 'Write Off' AND e.event_source = 'Payment'
GROUP BY 1
ORDER BY 1
"""

VINTAGE_LOSS_CURVES_SQL = """
WITH placed AS (
  SELECT order_id, CAST(date_trunc('month', order_date) AS DATE) AS vintage, currency, order_amt,
         CASE WHEN payment_type = 'PCL' THEN 'PCL' WHEN source IN ('ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE') THEN 'ANYWHERE_CARD'
              WHEN payment_type IS NOT NULL AND source IS NOT NULL THEN 'BNPL' END AS product
  FROM credit_orders WHERE status = 'Approved' AND order_date <= DATE '2025-06-30'),
vintages AS (
  SELECT vintage, product, currency, count(*) AS orders, coalesce(sum(order_amt), 0) AS originated,
         unnest(generate_series(0, date_diff('month', vintage, DATE '2025-06-01'))) AS age
  FROM placed GROUP BY vintage, product, currency),
lost AS (
  SELECT p.vintage, p.product, p.currency, e.event_date, e.amount_written_off AS amt
  FROM instalment_events e JOIN placed p ON e.order_id = p.order_id WHERE e.event_type = 'Write Off')
SELECT v.vintage, v.product, v.currency, CAST(v.age AS INTEGER) AS month_on_book, v.orders,
       CAST(v.originated AS DECIMAL(38,2)) AS originated_amt, CAST(coalesce(sum(l.amt), 0) AS DECIMAL(38,2)) AS written_off_amt,
       CAST(coalesce(sum(l.amt), 0) AS DOUBLE) / nullif(CAST(v.originated AS DOUBLE), 0) AS loss_rate
FROM vintages v LEFT JOIN lost l
  ON l.vintage = v.vintage AND l.product IS NOT DISTINCT FROM v.product AND l.currency IS NOT DISTINCT FROM v.currency
  AND l.event_date < v.vintage + to_months(CAST(v.age + 1 AS INTEGER))
GROUP BY v.vintage, v.product, v.currency, v.age, v.orders, v.originated
"""

# Exact counterpart of the approximate report, for checking its error.
WRITE_OFF_ORDERS_EXACT_SQL = """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, part_region,
       count(DISTINCT order_id) AS exact_orders, sum(amount_written_off) AS written_off_amt
FROM instalment_events
WHERE event_type = 'Write Off'
GROUP BY 1, 2
"""
