"""Monthly credit-bureau file of the monthly loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.columns import PACIFIC, UTC, as_date, convert_zone, epoch_seconds_to_ts
from ledgerwise.plans.loan_balances import AS_OF, OWING, cutoff_epoch
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.sinks import store_report
from ledgerwise.sources.tables import Tables

HISTORY_MONTHS = 24
#: More overdue instalments than this are written as this number.
MOST_OVERDUE = 6
CREDIT_FILE_COLUMNS = (
    "loan_id string, opened_date date, closed_date date, credit_amt decimal(18,2), current_balance decimal(38,2), "
    "past_due_amt decimal(38,2), overdue_instalments bigint, payment_history string"
)


def credit_bureau_file(
    instalment_versions: DataFrame, loan_events: DataFrame, as_of: str | dt.date = AS_OF, data_region: str = "US"
) -> DataFrame:
    """Balance, amount past due and payment history of every loan at the month end ``as_of``.

    Month 0 is that of ``as_of``, month 1 the one before, and so on; older versions count as of the last month.
    An instalment's version of a month stays in force until that of a later month, and once cancelled it
    stays so.  The history then is a fixed number of sums in one aggregate, without a row per month.
    """
    day = F.to_date(convert_zone(epoch_seconds_to_ts(F.col("event_epoch_s")), UTC, PACIFIC))
    month = F.least(F.months_between(F.lit(as_date(as_of)), F.last_day(day)).cast("int"), F.lit(HISTORY_MONTHS))
    latest = F.max(F.struct("event_epoch_s", "row_id", "status", "principal", "interest"))
    versions = (
        instalment_versions.filter((F.col("data_region") == data_region) & (F.col("event_epoch_s") < cutoff_epoch(as_of)))
        .groupBy("loan_instalment_id", "loan_id", month.alias("month"))
        .agg(latest.alias("version"), F.max(F.col("status") == "CANCELED").alias("cancelled"))
    )
    onwards = Window.partitionBy("loan_instalment_id").orderBy(F.col("month").desc(), "version.event_epoch_s", "version.row_id")
    lasting = versions.select(
        "loan_id",
        "month",
        "version.*",
        F.coalesce(F.lead("month").over(onwards), F.lit(-1)).alias("next_month"),
        F.max("cancelled").over(onwards.rowsBetween(Window.unboundedPreceding, 0)).alias("cancelled"),
    )
    overdue = (F.col("status") == "OVERDUE") & ~F.col("cancelled")
    owing = F.col("status").isin(*OWING) & ~F.col("cancelled") & (F.col("next_month") == -1)
    owed = F.coalesce("principal", F.lit(0)) + F.coalesce("interest", F.lit(0))

    def overdue_at(month: int):
        return F.count_if(overdue & (F.col("month") >= month) & (F.col("next_month") < month))

    history = [
        F.when(F.max("month") < m, "B").otherwise(F.least(overdue_at(m), F.lit(MOST_OVERDUE)).cast("string"))
        for m in range(1, HISTORY_MONTHS + 1)
    ]
    balances = lasting.groupBy("loan_id").agg(
        F.coalesce(F.sum(F.when(owing, owed)), F.lit(0)).alias("current_balance"),
        F.coalesce(F.sum(F.when(owing & (F.col("status") == "OVERDUE"), owed)), F.lit(0)).alias("past_due_amt"),
        overdue_at(0).alias("overdue_instalments"),
        F.concat(*history).alias("payment_history"),
    )
    terms = loan_events.groupBy("loan_id").agg(
        F.min("origination_date").alias("opened_date"),
        F.max("originated_principal").alias("credit_amt"),
        F.min(F.when(F.col("close_date") <= F.lit(as_date(as_of)), F.col("close_date"))).alias("closed_date"),
    )
    return conform(balances.join(terms, "loan_id", "left"), CREDIT_FILE_COLUMNS)


def credit_bureau_file_job(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Store the file of ``as_of``; a rerun replaces it, and files of other dates stay."""
    t = Tables(spark, source_dir)
    report = credit_bureau_file(t.loan_instalment_events, t.loan_events, as_of)
    return store_report(spark, report, f"credit_bureau_file/{as_date(as_of)}")


def _credit_file_sql(as_of: dt.date) -> str:
    cuts, month = [], as_of + dt.timedelta(days=1)
    for number in range(HISTORY_MONTHS + 1):
        cuts.append(f"({number}, {cutoff_epoch(month - dt.timedelta(days=1))})")
        month = (month - dt.timedelta(days=1)).replace(day=1)
    return f"""
WITH cuts(k, cut) AS (VALUES {", ".join(cuts)}),
versions AS (SELECT DISTINCT ON (row_id) * FROM loan_instalment_events WHERE data_region = 'US'),
chosen AS (
  SELECT c.k, v.*, row_number() OVER (PARTITION BY c.k, v.loan_instalment_id
      ORDER BY (v.status = 'CANCELED') DESC, v.event_epoch_s DESC, v.row_id DESC) AS rnk
  FROM cuts c JOIN versions v ON v.event_epoch_s < c.cut),
late AS (
  SELECT loan_id, k, count(*) FILTER (WHERE status = 'OVERDUE') AS n FROM chosen WHERE rnk = 1 GROUP BY loan_id, k),
begun AS (SELECT DISTINCT loan_id, k FROM chosen),
history AS (
  SELECT l.loan_id, string_agg(CASE WHEN b.k IS NULL THEN 'B' ELSE CAST(least(coalesce(t.n, 0), 6) AS VARCHAR) END, '' ORDER BY c.k) AS h
  FROM (SELECT loan_id FROM begun WHERE k = 0) l CROSS JOIN cuts c LEFT JOIN begun b ON b.loan_id = l.loan_id AND b.k = c.k
  LEFT JOIN late t ON t.loan_id = l.loan_id AND t.k = c.k WHERE c.k > 0 GROUP BY l.loan_id),
owed AS (
  SELECT loan_id, sum(coalesce(principal, 0) + coalesce(interest, 0)) AS total,
         sum(coalesce(principal, 0) + coalesce(interest, 0)) FILTER (WHERE status = 'OVERDUE') AS overdue,
         count(*) FILTER (WHERE status = 'OVERDUE') AS n
  FROM chosen WHERE k = 0 AND rnk = 1 AND status IN ('OWED', 'OVERDUE') GROUP BY loan_id),
terms AS (
  SELECT loan_id, min(origination_date) AS opened_date, max(originated_principal) AS credit_amt,
         min(close_date) FILTER (WHERE close_date <= DATE '{as_of}') AS closed_date FROM loan_events GROUP BY loan_id)
SELECT h.loan_id, t.opened_date, t.closed_date, t.credit_amt, CAST(coalesce(o.total, 0) AS DECIMAL(38,2)) AS current_balance,
       CAST(coalesce(o.overdue, 0) AS DECIMAL(38,2)) AS past_due_amt, coalesce(o.n, 0) AS overdue_instalments, h.h AS payment_history
FROM history h LEFT JOIN owed o ON h.loan_id = o.loan_id LEFT JOIN terms t ON h.loan_id = t.loan_id
"""


CREDIT_BUREAU_FILE_SQL = _credit_file_sql(as_date(AS_OF))
