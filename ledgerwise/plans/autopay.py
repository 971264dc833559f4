"""Autopay setting of orders, read from free-text order notes.

Agents and systems record autopay changes as notes.  A note is a toggle when,
tested case-sensitively in this order, it contains ``toggled Autopay off``
(off), ends with ``Autopay enabled`` (on), or is exactly ``Consumer Autopay
disabled`` (off).  Notes are never trimmed, so a trailing space defeats the
last two tests.

Each order's toggles are reduced to its first toggle and its last toggle in a
date range with one partially aggregated pass over the notes, then joined to
the orders once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, ntz
from ledgerwise.plans.loan_keys import restrict_orders
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

CHECKOUT_AFTER = "2024-01-31"
CUTOFF_START = "2022-10-18"
CUTOFF_END = "2024-07-31"
UNKNOWN_ENABLED_TS = "9999-01-01 00:00:00"

TOGGLE_COLUMNS = "row_id bigint, order_id bigint, toggle string, created_ts timestamp_ntz"
CHECKOUT_COLUMNS = (
    "order_id bigint, disabled_at_checkout boolean, order_date date, first_enabled_ts timestamp_ntz"
)
CUTOFF_COLUMNS = "order_id bigint, autopay_at_cutoff string"


def toggle_of(note: Column) -> Column:
    """'on', 'off' or NULL for a note's text."""
    return (
        F.when(note.contains("toggled Autopay off"), F.lit("off"))
        .when(note.endswith("Autopay enabled"), F.lit("on"))
        .when(note == "Consumer Autopay disabled", F.lit("off"))
    )


def autopay_toggles(notes: DataFrame) -> DataFrame:
    """One row per note that toggles autopay: row_id, order_id, toggle, created_ts."""
    return conform(_toggle_rows(notes), TOGGLE_COLUMNS)


def _toggle_rows(notes: DataFrame) -> DataFrame:
    return notes.select(
        "row_id", "order_id", toggle_of(F.col("note")).alias("toggle"), "created_ts", "created_date"
    ).filter(F.col("toggle").isNotNull())


def _toggle_summary(toggles: DataFrame, start=None, end=None) -> DataFrame:
    """Per order: first toggle (earliest, smaller row id) and, optionally, last toggle dated in range."""
    aggs = [F.min(F.struct("created_ts", "row_id", "toggle")).alias("first")]
    if start is not None:
        in_range = F.col("created_date").between(as_date(start), as_date(end))
        aggs.append(F.max(F.when(in_range, F.struct("created_ts", "row_id", "toggle"))).alias("last"))
    return toggles.groupBy("order_id").agg(*aggs)


def _setting_label(toggle: Column) -> Column:
    return F.when(toggle == "on", F.lit("autopay_enabled")).when(toggle == "off", F.lit("autopay_disabled"))


def _checkout_disabled() -> Column:
    return (
        F.when(F.col("first.toggle") == "on", F.lit(True))
        .when(F.col("first.toggle") == "off", F.lit(False))
        .otherwise(F.col("autopay_disabled"))
    )


def autopay_at_checkout(
    orders: DataFrame,
    notes: DataFrame,
    order_date_after: str = CHECKOUT_AFTER,
    order_ids: Sequence[int] | DataFrame | None = None,
) -> DataFrame:
    """Whether autopay was off at checkout and when it was first enabled, per approved order."""
    chosen = restrict_orders(
        orders.filter((F.col("status") == "Approved") & (F.col("order_date") > as_date(order_date_after))),
        order_ids,
    ).select("order_id", "order_date", "order_ts", "autopay_disabled")
    toggles = _toggle_rows(notes).join(chosen.select("order_id"), "order_id", "left_semi")
    result = (
        chosen.join(_toggle_summary(toggles), "order_id", "left")
        .withColumn("disabled_at_checkout", _checkout_disabled())
        .withColumn(
            "first_enabled_ts",
            F.when(F.col("disabled_at_checkout").isNull(), ntz(UNKNOWN_ENABLED_TS))
            .when(~F.col("disabled_at_checkout"), F.col("order_ts"))
            .otherwise(F.col("first.created_ts")),
        )
    )
    return conform(result, CHECKOUT_COLUMNS)


def autopay_at_cutoff(
    orders: DataFrame,
    notes: DataFrame,
    start: str = CUTOFF_START,
    end: str = CUTOFF_END,
    payment_type: str | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """Autopay setting of approved orders at the end of a range.

    Orders count when their order time lies between ``start`` 00:00 and ``end``
    00:00 (inclusive), so orders placed later on the end day are left out unless
    ``whole_end_day``.  The setting is the last toggle dated in the range, else
    the checkout state (which uses toggles of any date).
    """
    upper = ntz(f"{as_date(end)} 23:59:59.999999") if whole_end_day else ntz(f"{as_date(end)} 00:00:00")
    chosen = orders.filter(
        (F.col("status") == "Approved") & F.col("order_ts").between(ntz(f"{as_date(start)} 00:00:00"), upper)
    )
    if payment_type is not None:
        chosen = chosen.filter(F.col("payment_type") == payment_type)
    chosen = chosen.select("order_id", "autopay_disabled")
    toggles = _toggle_rows(notes).join(chosen.select("order_id"), "order_id", "left_semi")
    disabled = _checkout_disabled()
    result = chosen.join(_toggle_summary(toggles, start, end), "order_id", "left").withColumn(
        "autopay_at_cutoff",
        F.coalesce(
            _setting_label(F.col("last.toggle")),
            F.when(disabled, F.lit("autopay_disabled")).when(~disabled, F.lit("autopay_enabled")),
        ),
    )
    return conform(result, CUTOFF_COLUMNS)


def autopay_toggles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return autopay_toggles(Tables(spark, source_dir).order_notes)


def autopay_at_checkout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return autopay_at_checkout(t.credit_orders, t.order_notes)


def autopay_at_cutoff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return autopay_at_cutoff(t.credit_orders, t.order_notes)


AUTOPAY_TOGGLES_SQL = """
SELECT row_id, order_id,
       CASE WHEN note LIKE '%toggled Autopay off%' THEN 'off'
            WHEN note LIKE '%Autopay enabled' THEN 'on'
            WHEN note = 'Consumer Autopay disabled' THEN 'off' END AS toggle,
       created_ts
FROM order_notes
WHERE note LIKE '%toggled Autopay off%' OR note LIKE '%Autopay enabled' OR note = 'Consumer Autopay disabled'
"""

AUTOPAY_AT_CHECKOUT_SQL = f"""
WITH t AS ({AUTOPAY_TOGGLES_SQL}),
first_toggle AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_ts, row_id) AS rnk FROM t)
  WHERE rnk = 1),
base AS (
  SELECT o.order_id, o.order_date, o.order_ts, f.created_ts AS toggle_ts,
         CASE WHEN f.toggle = 'on' THEN TRUE WHEN f.toggle = 'off' THEN FALSE ELSE o.autopay_disabled END
           AS disabled_at_checkout
  FROM credit_orders o LEFT JOIN first_toggle f ON o.order_id = f.order_id
  WHERE o.status = 'Approved' AND o.order_date > DATE '2024-01-31')
SELECT order_id, disabled_at_checkout, order_date,
       CASE WHEN disabled_at_checkout IS NULL THEN TIMESTAMP '9999-01-01 00:00:00'
            WHEN NOT disabled_at_checkout THEN order_ts
            ELSE toggle_ts END AS first_enabled_ts
FROM base
"""

AUTOPAY_AT_CUTOFF_SQL = f"""
WITH t AS (SELECT a.*, n.created_date FROM ({AUTOPAY_TOGGLES_SQL}) a JOIN order_notes n ON a.row_id = n.row_id),
first_toggle AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_ts, row_id) AS rnk FROM t)
  WHERE rnk = 1),
last_toggle AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_ts DESC, row_id DESC) AS rnk
                 FROM t WHERE created_date BETWEEN DATE '2022-10-18' AND DATE '2024-07-31')
  WHERE rnk = 1),
base AS (
  SELECT o.order_id, l.toggle AS last_toggle,
         CASE WHEN f.toggle = 'on' THEN TRUE WHEN f.toggle = 'off' THEN FALSE ELSE o.autopay_disabled END
           AS disabled
  FROM credit_orders o
  LEFT JOIN first_toggle f ON o.order_id = f.order_id
  LEFT JOIN last_toggle l ON o.order_id = l.order_id
  WHERE o.status = 'Approved'
    AND o.order_ts BETWEEN TIMESTAMP '2022-10-18 00:00:00' AND TIMESTAMP '2024-07-31 00:00:00')
SELECT order_id,
       CASE WHEN last_toggle = 'on' THEN 'autopay_enabled'
            WHEN last_toggle = 'off' THEN 'autopay_disabled'
            WHEN disabled THEN 'autopay_disabled'
            WHEN NOT disabled THEN 'autopay_enabled' END AS autopay_at_cutoff
FROM base
"""
