"""Monthly-loan master list and the quarterly refund split.

The master joins approved monthly-loan orders to the current terms of their
loan, its close milestone and its first settlement.  The refund reports then
take the master rows of settled loans in one state under a principal cap and
split each quarter's unreversed refunds into the part allocated to already-paid
instalments (after payment) and the rest (before payment).

Versions of a loan are reduced with ``rank`` so ties are kept, as a loan can
carry two versions at the same instant with different rates; rows multiplied by
such ties are reported, not silently dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import (
    NEW_YORK,
    PACIFIC,
    UTC,
    as_date,
    convert_zone,
    epoch_seconds_to_ts,
    order_id_text,
)
from ledgerwise.operators.joins import exclude_not_in, mark_not_in
from ledgerwise.operators.picks import ties_per_key
from ledgerwise.plans.loan_keys import loan_versions_with_order
from ledgerwise.plans.loan_tracing import allocation_total
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.sinks import kept, store_report
from ledgerwise.sources.tables import Tables

SINCE = "2022-10-03"
PERIOD_START = "2023-10-01"
PERIOD_END = "2023-12-31"
STATE = "GA"
MAX_PRINCIPAL = 3000
SPLIT_RUN_DATE = "2024-01-02"

SNAPSHOT_COLUMNS = (
    "loan_id string, part_region string, event_epoch_s bigint, external_ref string, term int, period string, "
    "target_apr decimal(9,6), effective_rate decimal(9,6), effective_apr decimal(9,6), origination_date date, "
    "originated_principal decimal(18,2), interest_cap decimal(18,2), country_code string, time_zone string, "
    "status string, currency string, state string, order_source string"
)
MILESTONE_COLUMNS = (
    "loan_id string, external_ref string, milestone string, close_date date, status string, "
    "close_ts_utc timestamp_ntz, origination_date date"
)
SETTLEMENT_COLUMNS = "loan_id string, consumer_id bigint, order_id bigint, settlement_date date"
INTEREST_PAID_COLUMNS = "loan_id string, interest_paid decimal(18,2), payment_ts timestamp_ntz"
MASTER_COLUMNS = (
    "part_region string, order_id bigint, country_code string, order_ts timestamp_ntz, origination_date date, "
    "order_amt decimal(18,2), consumer_id bigint, originated_principal decimal(18,2), currency string, "
    "loan_id string, term int, order_ts_new_york timestamp_ntz, period string, target_apr decimal(9,6), "
    "effective_rate decimal(9,6), effective_apr decimal(9,6), interest_cap decimal(18,2), time_zone string, "
    "state string, order_source string, status string, close_ts_utc timestamp_ntz, close_date date, "
    "settlement_date date"
)
TOTAL_REFUND_COLUMNS = "order_id bigint, loan_id string, total_refund decimal(28,2)"
AFTER_PAYMENT_COLUMNS = "order_id bigint, loan_id string, after_principal decimal(28,2), after_interest decimal(28,2)"
SPLIT_COLUMNS = (
    "total_refund decimal(28,2), refund_before_payment decimal(30,2), after_interest decimal(28,2), "
    "after_principal decimal(28,2), order_id bigint, loan_id string"
)


def window_end(run_date: str | dt.date | None) -> dt.date:
    """Last origination day covered: two days before the run date (today by default)."""
    return (as_date(run_date) if run_date is not None else dt.date.today()) - dt.timedelta(days=2)


def loan_terms_snapshot(loan_events: DataFrame, since: str = SINCE, run_date: str | dt.date | None = None):
    """Current terms of each started loan originated in ``[since, run_date - 2 days]``.

    Part A: each loan's latest started IN_PROGRESS versions (ties kept).  Part B:
    each loan's latest started CLOSED versions, relabelled IN_PROGRESS, for loans
    whose reference never had a started IN_PROGRESS version (SQL ``NOT IN``
    semantics, evaluated with an ordinary anti-join plus a NULL check).
    """
    started = loan_events.filter(F.col("start_date").isNotNull())
    in_window = started.filter(
        F.col("origination_date").between(as_date(since), window_end(run_date))
        & F.col("status").isin("IN_PROGRESS", "CLOSED")
    )
    # One ranking over (loan, status) serves both parts with a single shuffle, and
    # one left join flags the closed versions that pass the NOT IN test.
    latest = ties_per_key(in_window, ["loan_id", "status"], [F.col("event_epoch_s").desc()])
    in_progress_refs = started.filter(F.col("status") == "IN_PROGRESS").select("external_ref")
    flagged = mark_not_in(latest, "external_ref", in_progress_refs, "external_ref", "_never_in_progress")
    kept = flagged.filter(
        (F.col("status") == "IN_PROGRESS") | ((F.col("status") == "CLOSED") & F.col("_never_in_progress"))
    ).withColumn("status", F.lit("IN_PROGRESS"))
    return conform(kept, SNAPSHOT_COLUMNS).distinct()


def loan_milestones(
    loan_events: DataFrame, since: str = SINCE, milestones: tuple[str, ...] = ("CLOSED", "ORIGINATED")
) -> DataFrame:
    """Latest CLOSED version with a close date, and latest ORIGINATED version with a start date.

    Both milestones come from one ranking over (loan, status), so the loan log
    is shuffled once; ties are kept.
    """
    closed = (F.col("status") == "CLOSED") & F.col("close_date").isNotNull()
    originated = (
        (F.col("status") == "ORIGINATED")
        & F.col("start_date").isNotNull()
        & (F.col("origination_date") >= as_date(since))
    )
    wanted = F.lit(False)
    if "CLOSED" in milestones:
        wanted = wanted | closed
    if "ORIGINATED" in milestones:
        wanted = wanted | originated
    latest = ties_per_key(loan_events.filter(wanted), ["loan_id", "status"], [F.col("event_epoch_s").desc()])
    is_closed = F.col("status") == "CLOSED"
    rows = latest.select(
        "loan_id",
        "external_ref",
        F.col("status").alias("milestone"),
        F.when(is_closed, F.col("close_date")).alias("close_date"),
        F.when(is_closed, F.col("status")).alias("status"),
        F.when(is_closed, epoch_seconds_to_ts(F.col("event_epoch_s"))).alias("close_ts_utc"),
        F.when(~is_closed, F.col("origination_date")).alias("origination_date"),
    )
    return conform(rows.distinct(), MILESTONE_COLUMNS)


def loan_first_settlement(loan_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Earliest settlement date of each loan linked to an order; unsettled loans kept with NULL.

    Settlements are reduced per loan before the join, so unsettled loans never
    pile up in one window partition.
    """
    pairs = (
        loan_versions_with_order(loan_events)
        .filter(F.col("order_id").isNotNull())
        .select("loan_id", "order_id")
        .distinct()
        .join(orders.select("order_id", "consumer_id"), "order_id")
    )
    first = loan_events.groupBy("loan_id").agg(F.min("settlement_date").alias("settlement_date"))
    return conform(pairs.join(first, "loan_id", "left"), SETTLEMENT_COLUMNS)


def loan_interest_paid(loan_payments: DataFrame) -> DataFrame:
    """Distinct interest amounts of loan payments with the payment time in New York."""
    rows = loan_payments.filter(F.col("type") == "PAYMENT").select(
        "loan_id",
        F.col("interest").alias("interest_paid"),
        convert_zone(F.col("payment_ts"), UTC, NEW_YORK).alias("payment_ts"),
    )
    return conform(rows, INTEREST_PAID_COLUMNS).distinct()


def loan_order_master(
    orders: DataFrame, loan_events: DataFrame, since: str = SINCE, run_date: str | dt.date | None = None
) -> DataFrame:
    """Approved monthly-loan orders in the window with loan terms, status, close and settlement."""
    base = orders.filter(
        (F.col("status") == "Approved")
        & (F.col("payment_type") == "PCL")
        & F.col("order_date").between(as_date(since), window_end(run_date))
    ).select(
        "order_id",
        "order_ts",
        F.col("order_date").alias("origination_date"),
        "order_amt",
        "consumer_id",
        order_id_text(F.col("order_id")).alias("order_ref"),
    )
    terms = loan_terms_snapshot(loan_events, since, run_date).withColumn("order_ref", F.trim("external_ref"))
    terms = terms.drop("origination_date", "external_ref").withColumnRenamed("status", "snapshot_status")
    closed = (
        loan_milestones(loan_events, since, milestones=("CLOSED",))
        .select("loan_id", F.col("status").alias("closed_status"), "close_ts_utc", "close_date")
    )
    settled = loan_first_settlement(loan_events, orders).select("loan_id", "settlement_date")
    master = (
        base.join(terms, "order_ref", "left")
        .join(closed, "loan_id", "left")
        .join(settled, "loan_id", "left")
        .withColumn("status", F.coalesce("closed_status", "snapshot_status"))
        .withColumn("order_ts_new_york", convert_zone(F.col("order_ts"), PACIFIC, NEW_YORK))
    )
    return conform(master, MASTER_COLUMNS)


def _eligible_refunds(
    master: DataFrame,
    loan_payments: DataFrame,
    period_start: str,
    period_end: str,
    state: str | None,
    max_principal: float | None,
) -> DataFrame:
    """Master rows of settled loans in scope, each joined to its unreversed refunds in the period.

    Without a ``state`` or ``max_principal``, loans of all states or sizes are in scope.
    """
    scoped = master.filter(F.col("settlement_date") <= as_date(period_end))
    if state is not None:
        scoped = scoped.filter(F.col("state") == state)
    if max_principal is not None:
        scoped = scoped.filter(F.col("originated_principal") <= max_principal)
    scoped = scoped.select("order_id", "loan_id")
    reversals = loan_payments.filter(F.col("type") == "REVERSAL").select("loan_payment_id")
    refunds = loan_payments.filter(
        (F.col("type") == "REFUND")
        & F.to_date("payment_ts").between(as_date(period_start), as_date(period_end))
    ).select("loan_id", "loan_payment_id", "principal", "allocations")
    unreversed = exclude_not_in(refunds, "loan_payment_id", reversals, "loan_payment_id")
    return scoped.join(unreversed, "loan_id")


def loan_total_refunds(
    master: DataFrame,
    loan_payments: DataFrame,
    period_start: str = PERIOD_START,
    period_end: str = PERIOD_END,
    state: str | None = STATE,
    max_principal: float | None = MAX_PRINCIPAL,
) -> DataFrame:
    """Unreversed refund principal per master order and loan in the period."""
    return _totals(_eligible_refunds(master, loan_payments, period_start, period_end, state, max_principal))


def _totals(eligible: DataFrame) -> DataFrame:
    totals = eligible.groupBy("order_id", "loan_id").agg(F.sum("principal").alias("total_refund"))
    return conform(totals, TOTAL_REFUND_COLUMNS)


def loan_refunds_after_payment(
    master: DataFrame,
    loan_payments: DataFrame,
    period_start: str = PERIOD_START,
    period_end: str = PERIOD_END,
    state: str | None = STATE,
    max_principal: float | None = MAX_PRINCIPAL,
) -> DataFrame:
    """Principal and interest of the same refunds allocated to already-paid instalments."""
    return _after_payment(_eligible_refunds(master, loan_payments, period_start, period_end, state, max_principal))


def _after_payment(eligible: DataFrame) -> DataFrame:
    sums = eligible.groupBy("order_id", "loan_id").agg(
        F.sum(allocation_total("principal")).alias("after_principal"),
        F.sum(allocation_total("interest")).alias("after_interest"),
    )
    return conform(sums, AFTER_PAYMENT_COLUMNS)


def loan_refund_split(totals: DataFrame, after: DataFrame) -> DataFrame:
    """Refunds split into before- and after-payment parts; joined on order id only."""
    split = totals.join(after.drop("loan_id"), "order_id", "left").withColumn(
        "refund_before_payment",
        F.col("total_refund") - F.col("after_principal") - F.col("after_interest"),
    )
    return conform(split, SPLIT_COLUMNS)


# ---- jobs --------------------------------------------------------------------------


def loan_terms_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_terms_snapshot(Tables(spark, source_dir).loan_events)


def loan_milestones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_milestones(Tables(spark, source_dir).loan_events)


def loan_first_settlement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return loan_first_settlement(t.loan_events, t.credit_orders)


def loan_interest_paid_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return loan_interest_paid(Tables(spark, source_dir).loan_payments)


def loan_order_master_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return loan_order_master(t.credit_orders, t.loan_events)


def _split_master(t: Tables, run_date: str = SPLIT_RUN_DATE) -> DataFrame:
    # ``run_date`` is the day of the run; the master's window ends two days earlier.
    return loan_order_master(t.credit_orders, t.loan_events, run_date=run_date)


def loan_total_refunds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return loan_total_refunds(_split_master(t), t.loan_payments)


def loan_refunds_after_payment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return loan_refunds_after_payment(_split_master(t), t.loan_payments)


def loan_refund_split_job(
    spark: SparkSession,
    source_dir: str,
    period_start: str = PERIOD_START,
    period_end: str = PERIOD_END,
    state: str = STATE,
    max_principal: int = MAX_PRINCIPAL,
    run_date: str = SPLIT_RUN_DATE,
) -> DataFrame:
    """Refund split for a period, committed as the ``loan_refund_split`` table.

    The master is built once: its in-scope rows joined to the period's
    unreversed refunds are kept and feed both refund sums of the run.
    """
    t = Tables(spark, source_dir)
    refunds = _eligible_refunds(
        _split_master(t, run_date), t.loan_payments, period_start, period_end, state, max_principal
    )
    with kept(refunds) as eligible:
        return store_report(spark, loan_refund_split(_totals(eligible), _after_payment(eligible)), "loan_refund_split")


# ---- reference SQL (DuckDB) --------------------------------------------------------

_SNAPSHOT_COLS = (
    "loan_id, part_region, event_epoch_s, external_ref, term, period, target_apr, effective_rate, effective_apr, "
    "origination_date, originated_principal, interest_cap, country_code, time_zone, status, currency, state, "
    "order_source"
)


def _snapshot_sql(run_date: str | None) -> str:
    end = f"DATE '{window_end(run_date)}'"
    cols_b = _SNAPSHOT_COLS.replace("status,", "'IN_PROGRESS' AS status,")
    return f"""
SELECT DISTINCT * FROM (
  SELECT {_SNAPSHOT_COLS} FROM (
    SELECT *, rank() OVER (PARTITION BY loan_id ORDER BY event_epoch_s DESC) AS rnk FROM loan_events
    WHERE status = 'IN_PROGRESS' AND start_date IS NOT NULL
      AND origination_date BETWEEN DATE '2022-10-03' AND {end}) WHERE rnk = 1
  UNION ALL
  SELECT {cols_b} FROM (
    SELECT *, rank() OVER (PARTITION BY loan_id ORDER BY event_epoch_s DESC) AS rnk FROM loan_events
    WHERE status = 'CLOSED' AND start_date IS NOT NULL
      AND origination_date BETWEEN DATE '2022-10-03' AND {end}) WHERE rnk = 1
    AND external_ref NOT IN (SELECT external_ref FROM loan_events
                             WHERE status = 'IN_PROGRESS' AND start_date IS NOT NULL))
"""


LOAN_TERMS_SNAPSHOT_SQL = _snapshot_sql(None)

LOAN_MILESTONES_SQL = """
SELECT DISTINCT * FROM (
  SELECT loan_id, external_ref, 'CLOSED' AS milestone, close_date, status,
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds(event_epoch_s) AS close_ts_utc,
         CAST(NULL AS DATE) AS origination_date
  FROM (SELECT *, rank() OVER (PARTITION BY loan_id ORDER BY event_epoch_s DESC) AS rnk FROM loan_events
        WHERE status = 'CLOSED' AND close_date IS NOT NULL) WHERE rnk = 1
  UNION ALL
  SELECT loan_id, external_ref, 'ORIGINATED', NULL, NULL, NULL, origination_date
  FROM (SELECT *, rank() OVER (PARTITION BY loan_id ORDER BY event_epoch_s DESC) AS rnk FROM loan_events
        WHERE status = 'ORIGINATED' AND start_date IS NOT NULL AND origination_date >= DATE '2022-10-03')
  WHERE rnk = 1)
"""

LOAN_FIRST_SETTLEMENT_SQL = """
WITH pairs AS (SELECT DISTINCT loan_id, try_cast(trim(external_ref) AS BIGINT) AS order_id FROM loan_events),
s AS (SELECT loan_id, min(settlement_date) AS settlement_date FROM loan_events GROUP BY 1)
SELECT p.loan_id, o.consumer_id, p.order_id, s.settlement_date
FROM pairs p JOIN credit_orders o ON p.order_id = o.order_id LEFT JOIN s ON p.loan_id = s.loan_id
"""

LOAN_INTEREST_PAID_SQL = """
SELECT DISTINCT loan_id, interest AS interest_paid,
       timezone('America/New_York', timezone('UTC', payment_ts)) AS payment_ts
FROM loan_payments WHERE type = 'PAYMENT'
"""


def _master_sql(run_date: str | None) -> str:
    end = f"DATE '{window_end(run_date)}'"
    return f"""
WITH base AS (
  SELECT * FROM credit_orders WHERE status = 'Approved' AND payment_type = 'PCL'
    AND order_date BETWEEN DATE '2022-10-03' AND {end}),
snap AS ({_snapshot_sql(run_date)}),
closed AS (SELECT * FROM ({LOAN_MILESTONES_SQL}) WHERE milestone = 'CLOSED'),
settled AS ({LOAN_FIRST_SETTLEMENT_SQL})
SELECT s.part_region, b.order_id, s.country_code, b.order_ts, b.order_date AS origination_date, b.order_amt,
       b.consumer_id, s.originated_principal, s.currency, s.loan_id, s.term,
       timezone('America/New_York', timezone('America/Los_Angeles', b.order_ts)) AS order_ts_new_york,
       s.period, s.target_apr, s.effective_rate, s.effective_apr, s.interest_cap, s.time_zone, s.state,
       s.order_source, coalesce(c.status, s.status) AS status, c.close_ts_utc, c.close_date, st.settlement_date
FROM base b
LEFT JOIN snap s ON CAST(b.order_id AS VARCHAR) = trim(s.external_ref)
LEFT JOIN closed c ON s.loan_id = c.loan_id
LEFT JOIN settled st ON s.loan_id = st.loan_id
"""


LOAN_ORDER_MASTER_SQL = _master_sql(None)

_ELIGIBLE_SQL = f"""
WITH m AS ({_master_sql(SPLIT_RUN_DATE)})
SELECT m.order_id, m.loan_id, p.loan_payment_id, p.principal, p.allocations
FROM m JOIN loan_payments p ON p.loan_id = m.loan_id
WHERE p.type = 'REFUND'
  AND p.loan_payment_id NOT IN (SELECT loan_payment_id FROM loan_payments WHERE type = 'REVERSAL')
  AND CAST(p.payment_ts AS DATE) BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
  AND m.settlement_date <= DATE '2023-12-31' AND m.state = 'GA' AND m.originated_principal <= 3000
"""

LOAN_TOTAL_REFUNDS_SQL = f"""
SELECT order_id, loan_id, CAST(sum(principal) AS DECIMAL(28,2)) AS total_refund FROM ({_ELIGIBLE_SQL}) GROUP BY 1, 2
"""

LOAN_REFUNDS_AFTER_PAYMENT_SQL = f"""
SELECT e.order_id, e.loan_id, CAST(coalesce(sum(t.a.principal), 0) AS DECIMAL(28,2)) AS after_principal,
       CAST(coalesce(sum(t.a.interest), 0) AS DECIMAL(28,2)) AS after_interest
FROM ({_ELIGIBLE_SQL}) e LEFT JOIN LATERAL (SELECT unnest(e.allocations) AS a) t ON TRUE
GROUP BY 1, 2
"""

LOAN_REFUND_SPLIT_SQL = f"""
SELECT a.total_refund,
       CAST(a.total_refund - b.after_principal - b.after_interest AS DECIMAL(30,2)) AS refund_before_payment,
       b.after_interest, b.after_principal, a.order_id, a.loan_id
FROM ({LOAN_TOTAL_REFUNDS_SQL}) a LEFT JOIN ({LOAN_REFUNDS_AFTER_PAYMENT_SQL}) b ON a.order_id = b.order_id
"""
