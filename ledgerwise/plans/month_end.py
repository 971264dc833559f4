"""Month-end close: run the finance reports for one month and store them together.

For month M (first day ``month``, last day ``month_end``):

* write-offs of US BNPL orders during M;
* the receivable of every US monthly-loan order at ``month_end``;
* loan balances and the portfolio totals at ``month_end``;
* interest accrued on monthly loans originated up to ``month_end``, accrued
  up to ``month_end``, by state;
* the refund split of refunds paid during M, over the loan master as it stood
  two days after ``month_end``.

Every report is committed as a table under ``month_end_close/<yyyy-mm>/`` and
the job returns one summary row per headline figure, computed from the stored
tables so the summary always describes what was published.  The inputs are read
once per run; Catalyst plans each report's scans with its own pruning.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, month_ends
from ledgerwise.plans import interest, loan_balances, loan_master, losses, receivables
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.sinks import commit_table, kept, read_version, report_target
from ledgerwise.sources.tables import Tables

DEFAULT_MONTH = "2024-06-01"
# The close covers all loans, of every state and size, however old.
PORTFOLIO_START = "1000-01-01"
SUMMARY_COLUMNS = "month_end date, report string, metric string, value decimal(38,6)"


def close_master(t: Tables, end: dt.date) -> DataFrame:
    """All monthly loans up to the month's end, which both refund reports read."""
    run_date = end + dt.timedelta(days=2)
    return loan_master.loan_order_master(t.credit_orders, t.loan_events, since=PORTFOLIO_START, run_date=run_date)


def close_reports(t: Tables, first: dt.date, end: dt.date, master: DataFrame) -> dict[str, DataFrame]:
    """The month's reports as DataFrames (not yet stored); portfolio totals follow from loan balances."""
    spark = t.spark
    origination = interest.order_origination_state(
        t.credit_orders, t.loan_events, start=PORTFOLIO_START, end=end.isoformat()
    )
    refunds = (master, t.loan_payments, first.isoformat(), end.isoformat(), None, None)
    by_order = interest.accrued_interest_by_order(origination, t.loan_accruals, accrual_end=end.isoformat())
    balances = loan_balances.loan_balance(t.loan_instalment_events, t.loan_events, as_of=end)
    return {
        "write_off_monthly": losses.write_off_monthly(
            t.instalment_events, t.credit_orders, spark, start=first.isoformat(), end=end.isoformat()
        ),
        "receivable_balance": receivables.receivable_balance(
            t.instalment_events, t.refunds, t.credit_orders, as_of=end
        ),
        "loan_balance": balances,
        "accrued_interest_by_state": interest.accrued_interest_by_state(by_order),
        "loan_refund_split": loan_master.loan_refund_split(
            loan_master.loan_total_refunds(*refunds), loan_master.loan_refunds_after_payment(*refunds)
        ),
    }


# Headline figures of each stored report: (report, metric, aggregate, column).
SUMMARY_METRICS = [
    ("write_off_monthly", "written_off_amt", "sum", "written_off_amt"),
    ("write_off_monthly", "written_off_orders", "sum", "written_off_cnt"),
    ("receivable_balance", "receivable", "sum", "balance"),
    ("receivable_balance", "orders", "count", "order_id"),
    ("loan_balance", "loans", "count_distinct", "loan_id"),
    ("portfolio_balance", "total_balance", "sum", "total_balance"),
    ("portfolio_balance", "interest_balance", "sum", "interest_balance"),
    ("portfolio_balance", "principal_balance", "sum", "principal_balance"),
    ("accrued_interest_by_state", "accrued_interest", "sum", "accrued_interest_amt"),
    ("loan_refund_split", "total_refund", "sum", "total_refund"),
    ("loan_refund_split", "refund_before_payment", "sum", "refund_before_payment"),
]

AGGREGATES = {"sum": F.sum, "count": F.count, "count_distinct": F.count_distinct}


def summarize(stored: dict[str, DataFrame], month_end: dt.date) -> DataFrame:
    parts = [
        stored[report].agg(AGGREGATES[agg](column).cast("decimal(38,6)").alias("value")).select(
            F.lit(month_end).alias("month_end"), F.lit(report).alias("report"), F.lit(metric).alias("metric"), "value"
        )
        for report, metric, agg, column in SUMMARY_METRICS
    ]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return conform(summary.coalesce(1), SUMMARY_COLUMNS)


def month_end_close(spark: SparkSession, source_dir: str, month: str | dt.date = DEFAULT_MONTH) -> DataFrame:
    """Run and store the month's close reports; return their headline figures."""
    t = Tables(spark, source_dir)
    first = as_date(month).replace(day=1)
    end = month_ends(first, first)[0]
    stored = {}
    folder = f"month_end_close/{first:%Y-%m}"
    # The reports are independent: submit their writes together so Spark schedules
    # their stages side by side instead of leaving the cluster idle between them.
    with kept(close_master(t, end)) as master, ThreadPoolExecutor(max_workers=5) as pool:
        reports = close_reports(t, first, end, master)
        paths = {
            name: pool.submit(commit_table, report, report_target(spark, f"{folder}/{name}"))
            for name, report in reports.items()
        }
        for name, future in paths.items():
            stored[name] = read_version(spark, future.result(), reports[name].schema)
    # Portfolio totals come from the stored loan balances rather than a second computation.
    portfolio = loan_balances.portfolio_balance(stored["loan_balance"])
    stored["portfolio_balance"] = read_version(
        spark, commit_table(portfolio, report_target(spark, f"{folder}/portfolio_balance")), portfolio.schema
    )
    return summarize(stored, end)
