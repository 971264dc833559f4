"""Orders and financed principal.

The financed principal of a BNPL order is what the lender actually lent: the
order amount less the merchant discount booked on the ledger and less the
up-front payment taken at checkout on the first instalment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date
from ledgerwise.functions.products import BNPL, is_product, product_of
from ledgerwise.operators.expand import expand_copies
from ledgerwise.sources.sinks import store_report
from ledgerwise.sources.tables import Tables

COHORT_START = "2020-03-16"
COHORT_END = "2022-04-30"
# Payment sources that take the first instalment at checkout.
DOWN_PAYMENT_SOURCES = ("Charge at ship", "BUY_PROCESS", "POS", "Buy process")


def order_product_segment(orders: DataFrame) -> DataFrame:
    """Every order with its product label (PCL, ANYWHERE_CARD, BNPL or NULL)."""
    return orders.select("order_id", product_of().alias("product"))


def order_cohort(
    orders: DataFrame,
    product: str = BNPL,
    start: str = COHORT_START,
    end: str = COHORT_END,
    consumer_ids: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Approved orders of one product placed in ``[start, end]``.

    ``consumer_ids`` limits the cohort: None means everyone, an empty list
    nobody; a DataFrame with a ``consumer_id`` column is applied as a semi-join
    so large id sets never pass through the driver.
    """
    cohort = orders.filter(
        (F.col("status") == "Approved")
        & F.col("order_date").between(as_date(start), as_date(end))
        & is_product(product)
    )
    if isinstance(consumer_ids, DataFrame):
        cohort = cohort.join(consumer_ids.select("consumer_id").distinct(), "consumer_id", "left_semi")
    elif consumer_ids is not None:
        cohort = cohort.filter(F.col("consumer_id").isin(list(consumer_ids)))
    return cohort.select(
        "order_id", "consumer_id", "first_payment_up_front", "merchant_id",
        "merchant_name", "order_date", "order_amt",
    )


def _invoiced(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("event_type") == "INVOICED") & F.col("instalment_id").isNotNull())


def instalment_sequence(ledger: DataFrame, cohort: DataFrame) -> DataFrame:
    """Number each cohort order's invoiced instalment rows 1..n by due date, per data region.

    Exact copies of a ledger row are separate rows and get consecutive numbers.
    Rather than sorting every copy inside one window task, copies are counted
    with a map-side combined aggregate before any join, a window runs over the few distinct
    instalments of each order to find where each one starts, and the copies'
    numbers are generated from that start (in chunks spread over tasks when an
    instalment has very many copies).  A single order with a huge number of
    copied rows therefore never lands in one sorting or generating task.
    """
    counted = (
        _invoiced(ledger)
        .groupBy("order_id", "data_region", "due_date", "instalment_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .join(cohort.select("order_id"), "order_id", "left_semi")
    )
    w = (
        Window.partitionBy("order_id", "data_region")
        .orderBy(F.col("due_date").asc_nulls_last(), F.col("instalment_id").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    started = counted.withColumn("before", F.coalesce(F.sum("copies").over(w), F.lit(0)))
    return expand_copies(started, "copies", "copy").select(
        "instalment_id",
        "data_region",
        "order_id",
        F.col("due_date").alias("original_due_date"),
        (F.col("before") + F.col("copy")).cast("int").alias("seq"),
    )


def order_discount(ledger: DataFrame, cohort: DataFrame) -> DataFrame:
    """Sum of DISCOUNT ledger amounts per cohort order (orders without one are absent)."""
    discounts = (
        ledger.filter(F.col("event_type") == "DISCOUNT")
        .groupBy("order_id")
        .agg(F.sum("amount_paid").alias("discount_amt"))
    )
    return discounts.join(cohort.select("order_id"), "order_id", "left_semi")


def first_instalments(ledger: DataFrame) -> DataFrame:
    """Each order's first instalment per data region, the one that ``instalment_sequence`` numbers 1."""
    place = F.struct(F.col("due_date").isNull().alias("undated"), "due_date", "instalment_id")
    first = _invoiced(ledger).groupBy("order_id", "data_region").agg(F.min(place).alias("first"))
    return first.select("order_id", "data_region", F.col("first.instalment_id").alias("instalment_id"))


def order_down_payment(
    ledger: DataFrame,
    payments: DataFrame,
    cohort: DataFrame,
    sources: Sequence[str] = DOWN_PAYMENT_SOURCES,
) -> DataFrame:
    """Up-front payment on instalment 1 of cohort orders that pay the first instalment at checkout."""
    up_front = cohort.filter(F.col("first_payment_up_front")).select("order_id")
    matched_payments = payments.filter(F.col("source").isin(*sources)).select(
        "payment_id", "data_region", F.col("completed_date").alias("event_date")
    )
    return (
        ledger.filter(F.col("event_type") == "PAYMENT")
        .select("order_id", "instalment_id", "data_region", "payment_id", "event_date", "amount_paid")
        .join(up_front, "order_id", "left_semi")
        .join(first_instalments(ledger), ["instalment_id", "data_region", "order_id"])
        .join(matched_payments, ["payment_id", "data_region", "event_date"])
        .groupBy("order_id")
        .agg(F.sum("amount_paid").alias("down_payment_amt"))
    )


def financed_principal(
    ledger: DataFrame,
    payments: DataFrame,
    cohort: DataFrame,
) -> DataFrame:
    """Order amount less discount less down payment, one row per cohort order."""
    discount = order_discount(ledger, cohort)
    down = order_down_payment(ledger, payments, cohort)
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        cohort.select("order_id", "order_amt")
        .join(discount, "order_id", "left")
        .join(down, "order_id", "left")
        .select(
            "order_id",
            "order_amt",
            F.coalesce("discount_amt", zero).alias("discount_amt"),
            F.coalesce("down_payment_amt", zero).alias("down_payment_amt"),
        )
        .withColumn(
            "principal_amt", F.col("order_amt") - F.col("discount_amt") - F.col("down_payment_amt")
        )
    )


# ---- jobs over a source folder -------------------------------------------------


def order_product_segment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_product_segment(Tables(spark, source_dir).credit_orders)


def order_cohort_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_cohort(Tables(spark, source_dir).credit_orders)


def instalment_sequence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return instalment_sequence(t.instalment_events, order_cohort(t.credit_orders))


def order_discount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return order_discount(t.instalment_events, order_cohort(t.credit_orders))


def order_down_payment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return order_down_payment(t.instalment_events, t.payments, order_cohort(t.credit_orders))


def financed_principal_job(
    spark: SparkSession, source_dir: str, start: str = COHORT_START, end: str = COHORT_END, product: str = BNPL
) -> DataFrame:
    """Financed principal of a cohort, committed as the ``financed_principal`` table."""
    t = Tables(spark, source_dir)
    cohort = order_cohort(t.credit_orders, product=product, start=start, end=end)
    report = financed_principal(t.instalment_events, t.payments, cohort)
    return store_report(spark, report, "financed_principal")


# ---- reference SQL (DuckDB) over the input tables, default parameters ------------

COHORT_SQL = """
SELECT order_id, consumer_id, first_payment_up_front, merchant_id, merchant_name, order_date, order_amt
FROM credit_orders
WHERE status = 'Approved' AND order_date BETWEEN DATE '2020-03-16' AND DATE '2022-04-30'
  AND payment_type IS DISTINCT FROM 'PCL'
  AND source NOT IN ('ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE')
  AND payment_type IS NOT NULL AND source IS NOT NULL
"""

ORDER_PRODUCT_SEGMENT_SQL = """
SELECT order_id,
       CASE WHEN payment_type = 'PCL' THEN 'PCL'
            WHEN source IN ('ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE') THEN 'ANYWHERE_CARD'
            WHEN payment_type IS NOT NULL AND source IS NOT NULL THEN 'BNPL' END AS product
FROM credit_orders
"""

INSTALMENT_SEQUENCE_SQL = f"""
WITH cohort AS ({COHORT_SQL})
SELECT e.instalment_id, e.data_region, e.order_id, e.due_date AS original_due_date,
       CAST(row_number() OVER (PARTITION BY e.order_id, e.data_region
                               ORDER BY e.due_date ASC NULLS LAST, e.instalment_id) AS INTEGER) AS seq
FROM instalment_events e JOIN cohort c ON e.order_id = c.order_id
WHERE e.event_type = 'INVOICED' AND e.instalment_id IS NOT NULL
"""

ORDER_DISCOUNT_SQL = f"""
WITH cohort AS ({COHORT_SQL})
SELECT e.order_id, CAST(sum(e.amount_paid) AS DECIMAL(28,2)) AS discount_amt
FROM instalment_events e JOIN cohort c ON e.order_id = c.order_id
WHERE e.event_type = 'DISCOUNT'
GROUP BY e.order_id
"""

ORDER_DOWN_PAYMENT_SQL = f"""
WITH up_front AS MATERIALIZED (SELECT order_id FROM ({COHORT_SQL}) WHERE first_payment_up_front),
first_instalments AS MATERIALIZED (
  SELECT instalment_id, data_region, order_id FROM ({INSTALMENT_SEQUENCE_SQL}) WHERE seq = 1),
checkout_paid AS MATERIALIZED (
  SELECT e.order_id, e.instalment_id, e.data_region, e.amount_paid
  FROM instalment_events e JOIN payments p
    ON e.data_region = p.data_region AND e.payment_id = p.payment_id AND e.event_date = p.completed_date
  WHERE e.event_type = 'PAYMENT' AND p.source IN ('Charge at ship', 'BUY_PROCESS', 'POS', 'Buy process'))
SELECT c.order_id, CAST(sum(c.amount_paid) AS DECIMAL(28,2)) AS down_payment_amt
FROM checkout_paid c
JOIN first_instalments s
  ON c.data_region = s.data_region AND c.instalment_id = s.instalment_id AND c.order_id = s.order_id
WHERE c.order_id IN (SELECT order_id FROM up_front)
GROUP BY c.order_id
"""

FINANCED_PRINCIPAL_SQL = f"""
WITH cohort AS ({COHORT_SQL}),
d AS ({ORDER_DISCOUNT_SQL}),
p AS ({ORDER_DOWN_PAYMENT_SQL}),
staged AS (
  SELECT c.order_id, c.order_amt, coalesce(d.discount_amt, 0) AS discount_amt,
         coalesce(p.down_payment_amt, 0) AS down_payment_amt
  FROM cohort c LEFT JOIN d ON c.order_id = d.order_id LEFT JOIN p ON c.order_id = p.order_id)
SELECT order_id, order_amt, CAST(discount_amt AS DECIMAL(28,2)) AS discount_amt,
       CAST(down_payment_amt AS DECIMAL(28,2)) AS down_payment_amt,
       CAST(order_amt - discount_amt - down_payment_amt AS DECIMAL(30,2)) AS principal_amt
FROM staged
"""
