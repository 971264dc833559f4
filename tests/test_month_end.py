"""The month-end close publishes exactly what each report gives when run alone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise.plans import loan_balances, losses, month_end, receivables
from ledgerwise.sources.tables import Tables


def test_close_summary_matches_reports_run_alone(spark, sf001):
    summary = {
        (r.report, r.metric): r.value for r in month_end.month_end_close(spark, sf001, "2024-06-01").collect()
    }
    assert {m[:2] for m in month_end.SUMMARY_METRICS} == set(summary)
    t = Tables(spark, sf001)
    end = dt.date(2024, 6, 30)
    receivable = receivables.receivable_balance(t.instalment_events, t.refunds, t.credit_orders, as_of=end)
    got = receivable.agg(F.sum("balance"), F.count(F.lit(1))).first()
    assert summary[("receivable_balance", "receivable")] == Decimal(got[0] or 0)
    assert summary[("receivable_balance", "orders")] == got[1]
    portfolio = loan_balances.portfolio_balance(
        loan_balances.loan_balance(t.loan_instalment_events, t.loan_events, as_of=end)
    ).first()
    assert summary[("portfolio_balance", "total_balance")] == portfolio.total_balance
    assert summary[("portfolio_balance", "principal_balance")] == portfolio.principal_balance
    write_offs = losses.write_off_monthly(
        t.instalment_events, t.credit_orders, spark, start="2024-06-01", end="2024-06-30"
    ).collect()
    assert summary[("write_off_monthly", "written_off_amt")] == (write_offs[0].written_off_amt if write_offs else None)


def test_close_is_replaced_not_appended(spark, sf001):
    first = month_end.month_end_close(spark, sf001, "2024-06-01").collect()
    second = month_end.month_end_close(spark, sf001, "2024-06-01").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
