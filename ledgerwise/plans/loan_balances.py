"""Outstanding monthly-loan balances from instalment versions.

Each loan instalment is a log of versions (OWED, OVERDUE, PAID, CANCELED...).
Its state at a cut-off is its latest version before the cut-off, except that a
CANCELED version before the cut-off always wins.  A loan's balance is the
principal and interest of its instalments whose state is OWED or OVERDUE.

The cut-off is the instant of midnight in America/Los_Angeles that starts the
day after ``as_of``; it is computed once as an epoch literal so the filter is
pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.columns import (
    PACIFIC,
    UTC,
    as_date,
    convert_zone,
    epoch_seconds_to_ts,
    month_ends,
    pacific_midnight_epoch,
)
from ledgerwise.operators.calendar import calendar_months
from ledgerwise.operators.picks import first_per_key
from ledgerwise.plans.loan_keys import loan_references
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

AS_OF = "2024-06-30"
OWING = ("OWED", "OVERDUE")

LOAN_BALANCE_COLUMNS = (
    "loan_id string, order_id bigint, order_bal decimal(38,2), "
    "accrued_unpaid_interest decimal(38,2), unpaid_principal decimal(38,2)"
)
BY_STATE_COLUMNS = (
    "origination_state string, loans bigint, unpaid_principal decimal(38,2), "
    "accrued_unpaid_interest decimal(38,2), total_balance decimal(38,2)"
)
PORTFOLIO_COLUMNS = "total_balance decimal(38,2), interest_balance decimal(38,2), principal_balance decimal(38,2)"
HISTORY_COLUMNS = (
    "month_end date, loans bigint, total_balance decimal(38,2), "
    "interest_balance decimal(38,2), principal_balance decimal(38,2)"
)


def cutoff_epoch(as_of: str | dt.date) -> int:
    """Epoch seconds of 00:00 Pacific on the day after ``as_of``."""
    return pacific_midnight_epoch(as_date(as_of) + dt.timedelta(days=1))


def _owed_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: principal and interest sums; interest is NULL when any summed interest is."""
    return df.groupBy(*keys).agg(
        F.sum("principal").alias("unpaid_principal"),
        F.when(F.count_if(F.col("interest").isNull()) > 0, F.lit(None))
        .otherwise(F.sum("interest"))
        .alias("accrued_unpaid_interest"),
    )


def _with_orders(per_loan: DataFrame, loan_events: DataFrame) -> DataFrame:
    """Left-join each loan to its distinct orders (a NULL order where a loan or its reference is missing)."""
    return per_loan.join(loan_references(loan_events), "loan_id", "left").withColumn(
        "order_bal", F.col("accrued_unpaid_interest") + F.col("unpaid_principal")
    )


def owed_per_loan(instalment_versions: DataFrame, as_of: str | dt.date = AS_OF, data_region: str = "US"):
    """Per loan with something owed at ``as_of``: unpaid_principal, accrued_unpaid_interest."""
    kept = instalment_versions.filter(
        (F.col("data_region") == data_region) & (F.col("event_epoch_s") < F.lit(cutoff_epoch(as_of)))
    ).select("loan_instalment_id", "loan_id", "status", "principal", "interest", "event_epoch_s", "row_id")
    chosen = first_per_key(
        kept,
        ["loan_instalment_id"],
        [
            (F.col("status") == "CANCELED").desc(),
            F.col("event_epoch_s").desc(),
            F.col("row_id").desc(),
        ],
    )
    return _owed_sums(chosen.filter(F.col("status").isin(*OWING)), ["loan_id"])


def loan_balance(
    instalment_versions: DataFrame,
    loan_events: DataFrame,
    as_of: str | dt.date = AS_OF,
    data_region: str = "US",
) -> DataFrame:
    """Unpaid principal and accrued unpaid interest of each loan at ``as_of``, per order."""
    per_loan = owed_per_loan(instalment_versions, as_of, data_region)
    return conform(_with_orders(per_loan, loan_events), LOAN_BALANCE_COLUMNS)


def loan_balance_by_state(
    instalment_versions: DataFrame,
    loan_events: DataFrame,
    as_of: str | dt.date = AS_OF,
    data_region: str = "US",
) -> DataFrame:
    """Outstanding monthly-loan balances at ``as_of`` by the state on each loan's latest version.

    Each loan counts once (not once per order).  A loan whose latest version has
    no state is reported under ``UNKNOWN``.  ``total_balance`` is principal plus
    interest, a loan with unknown interest contributing its principal only.
    """
    per_loan = owed_per_loan(instalment_versions, as_of, data_region)
    latest = first_per_key(
        loan_events.select("loan_id", "state", "event_epoch_s"),
        ["loan_id"],
        [F.col("event_epoch_s").desc(), F.col("state").asc_nulls_last()],
    ).select("loan_id", F.coalesce("state", F.lit("UNKNOWN")).alias("origination_state"))
    by_state = (
        per_loan.join(latest, "loan_id", "left")
        .withColumn("origination_state", F.coalesce("origination_state", F.lit("UNKNOWN")))
        .groupBy("origination_state")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("unpaid_principal").alias("unpaid_principal"),
            F.sum("accrued_unpaid_interest").alias("accrued_unpaid_interest"),
        )
        .withColumn(
            "total_balance",
            F.col("unpaid_principal") + F.coalesce(F.col("accrued_unpaid_interest"), F.lit(0)),
        )
    )
    return conform(by_state, BY_STATE_COLUMNS).orderBy("origination_state")


def portfolio_balance(balances: DataFrame) -> DataFrame:
    """One row of totals over loan balance rows (a loan on two orders counts twice)."""
    totals = balances.agg(
        F.sum("order_bal").alias("total_balance"),
        F.sum("accrued_unpaid_interest").alias("interest_balance"),
        F.sum("unpaid_principal").alias("principal_balance"),
    )
    return conform(totals, PORTFOLIO_COLUMNS)


def _pacific_date(epoch_s) -> F.Column:
    return F.to_date(convert_zone(epoch_seconds_to_ts(epoch_s), UTC, PACIFIC))


def _last_month_end_on_or_before(day: F.Column) -> F.Column:
    return F.when(F.last_day(day) == day, day).otherwise(F.date_sub(F.trunc(day, "month"), 1))


def loan_balance_history(
    instalment_versions: DataFrame,
    loan_events: DataFrame,
    first_month_end: str = "2022-01-31",
    last_month_end: str = "2025-06-30",
    data_region: str = "US",
) -> DataFrame:
    """Portfolio loan balance and number of owing loans at every month end of the range.

    Equal, month by month, to ``portfolio_balance(loan_balance(as_of=month_end))``.

    Instead of re-running the snapshot per month, each instalment's versions are
    first reduced to the last version of each Pacific month (a map-side combined
    aggregate, so an instalment with a huge log costs one row per month).  The
    version of month ``m`` is the instalment's state from month end ``m`` until
    the month before its next version, and never from the month of its first
    cancellation on.  Those month spans are generated with ``sequence`` and
    summed per loan and month.
    """
    spark = instalment_versions.sparkSession
    ends = month_ends(first_month_end, last_month_end)
    first_end, last_end = ends[0], ends[-1]
    versions = instalment_versions.filter(
        (F.col("data_region") == data_region) & (F.col("event_epoch_s") < F.lit(cutoff_epoch(last_end)))
    ).withColumn("month_end", F.last_day(_pacific_date(F.col("event_epoch_s"))))
    monthly = versions.groupBy("loan_instalment_id", "month_end").agg(
        F.max(
            F.struct("event_epoch_s", "row_id", "status", "principal", "interest", "loan_id")
        ).alias("last"),
        F.max((F.col("status") == "CANCELED").cast("int")).alias("cancelled"),
    )
    in_order = Window.partitionBy("loan_instalment_id").orderBy("month_end")
    whole = Window.partitionBy("loan_instalment_id")
    spans = (
        monthly.select(
            "*",
            F.lead("month_end").over(in_order).alias("next_end"),
            F.min(F.when(F.col("cancelled") == 1, F.col("month_end"))).over(whole).alias("cancel_end"),
        )
        .filter(
            (F.col("cancel_end").isNull() | (F.col("month_end") < F.col("cancel_end")))
            & F.col("last.status").isin(*OWING)
        )
        .withColumn(
            "until",
            F.least(
                F.lit(last_end),
                _last_month_end_on_or_before(F.date_sub(F.least("next_end", "cancel_end"), 1)),
            ),
        )
        .withColumn("from", F.greatest(F.col("month_end"), F.lit(first_end)))
        .filter(F.col("from") <= F.col("until"))
    )
    exploded = spans.select(
        F.col("last.loan_id").alias("loan_id"),
        F.col("last.principal").alias("principal"),
        F.col("last.interest").alias("interest"),
        F.explode(
            F.sequence(F.trunc("from", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start"),
    ).withColumn("month_end", F.last_day("month_start"))
    per_loan = _owed_sums(exploded, ["loan_id", "month_end"])
    rows = _with_orders(per_loan, loan_events)
    per_month = rows.groupBy("month_end").agg(
        F.count_distinct("loan_id").alias("loans"),
        F.sum("order_bal").alias("total_balance"),
        F.sum("accrued_unpaid_interest").alias("interest_balance"),
        F.sum("unpaid_principal").alias("principal_balance"),
    )
    months = calendar_months(spark, first_end, last_end).select("month_end")
    history = (
        F.broadcast(months)
        .join(per_month, "month_end", "left")
        .withColumn("loans", F.coalesce("loans", F.lit(0)))
        .orderBy("month_end")
    )
    return conform(history, HISTORY_COLUMNS)


def loan_balance_job(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return loan_balance(t.loan_instalment_events, t.loan_events, as_of=as_of)


def loan_balance_by_state_job(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return loan_balance_by_state(t.loan_instalment_events, t.loan_events, as_of=as_of)


def portfolio_balance_job(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, source_dir)
    return portfolio_balance(loan_balance(t.loan_instalment_events, t.loan_events, as_of=as_of))


def loan_balance_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return loan_balance_history(t.loan_instalment_events, t.loan_events)


def _loan_balance_sql(as_of: dt.date) -> str:
    cutoff = cutoff_epoch(as_of)
    return f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY loan_instalment_id
      ORDER BY (status = 'CANCELED') DESC, event_epoch_s DESC, row_id DESC) AS rnk
  FROM loan_instalment_events
  WHERE data_region = 'US' AND event_epoch_s < {cutoff}),
per_loan AS (
  SELECT loan_id,
         CASE WHEN count(*) FILTER (WHERE interest IS NULL) > 0 THEN NULL ELSE sum(interest) END
           AS accrued_unpaid_interest,
         sum(principal) AS unpaid_principal
  FROM kept WHERE rnk = 1 AND status IN ('OWED', 'OVERDUE') GROUP BY loan_id),
pairs AS (
  SELECT DISTINCT loan_id, try_cast(trim(external_ref) AS BIGINT) AS order_id
  FROM loan_events)
SELECT b.loan_id, p.order_id,
       CAST(b.accrued_unpaid_interest + b.unpaid_principal AS DECIMAL(38,2)) AS order_bal,
       CAST(b.accrued_unpaid_interest AS DECIMAL(38,2)) AS accrued_unpaid_interest,
       CAST(b.unpaid_principal AS DECIMAL(38,2)) AS unpaid_principal
FROM per_loan b LEFT JOIN pairs p ON b.loan_id = p.loan_id
"""


LOAN_BALANCE_SQL = _loan_balance_sql(as_date(AS_OF))

PORTFOLIO_BALANCE_SQL = f"""
SELECT CAST(sum(order_bal) AS DECIMAL(38,2)) AS total_balance,
       CAST(sum(accrued_unpaid_interest) AS DECIMAL(38,2)) AS interest_balance,
       CAST(sum(unpaid_principal) AS DECIMAL(38,2)) AS principal_balance
FROM ({LOAN_BALANCE_SQL})
"""

LOAN_BALANCE_HISTORY_SQL = "\nUNION ALL\n".join(
    f"""SELECT DATE '{m}' AS month_end, count(DISTINCT loan_id) AS loans,
       CAST(sum(order_bal) AS DECIMAL(38,2)) AS total_balance,
       CAST(sum(accrued_unpaid_interest) AS DECIMAL(38,2)) AS interest_balance,
       CAST(sum(unpaid_principal) AS DECIMAL(38,2)) AS principal_balance
FROM ({_loan_balance_sql(m)})"""
    for m in month_ends("2022-01-31", "2025-06-30")
) + "\nORDER BY month_end"

LOAN_BALANCE_BY_STATE_SQL = f"""
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY loan_instalment_id
      ORDER BY (status = 'CANCELED') DESC, event_epoch_s DESC, row_id DESC) AS rnk
  FROM loan_instalment_events
  WHERE data_region = 'US' AND event_epoch_s < {cutoff_epoch(as_date(AS_OF))}),
per_loan AS (
  SELECT loan_id, sum(principal) AS unpaid_principal,
         CASE WHEN count(*) FILTER (WHERE interest IS NULL) > 0 THEN NULL ELSE sum(interest) END
           AS accrued_unpaid_interest
  FROM kept WHERE rnk = 1 AND status IN ('OWED', 'OVERDUE') GROUP BY loan_id),
latest AS (
  SELECT loan_id, coalesce(state, 'UNKNOWN') AS origination_state FROM (
    SELECT loan_id, state, row_number() OVER (PARTITION BY loan_id
        ORDER BY event_epoch_s DESC, state ASC NULLS LAST) AS rnk FROM loan_events) WHERE rnk = 1)
SELECT coalesce(l.origination_state, 'UNKNOWN') AS origination_state, count(*) AS loans,
       CAST(sum(p.unpaid_principal) AS DECIMAL(38,2)) AS unpaid_principal,
       CAST(sum(p.accrued_unpaid_interest) AS DECIMAL(38,2)) AS accrued_unpaid_interest,
       CAST(sum(p.unpaid_principal) + coalesce(sum(p.accrued_unpaid_interest), 0) AS DECIMAL(38,2)) AS total_balance
FROM per_loan p LEFT JOIN latest l ON p.loan_id = l.loan_id
GROUP BY 1 ORDER BY 1
"""
