"""Declined applications for adverse-action reporting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import PACIFIC, UTC, as_date, convert_zone, epoch_millis_to_ts, pacific_midnight_epoch
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

# Checkout drop-out reasons that are declines for payment or fraud reasons.
DECLINE_REASONS = ("Invalid Payment details", "Insufficient Funds", "Risk - Fraud", "Payment error")
# Status reasons of attempts that are not real applications.
EXCLUDED_STATUS_REASONS = ("TEST_TRANSACTION", "DUPLICATE_ATTEMPT")
# Lender-decision reason codes of declined card purchases (credit, fraud, identity,
# payment method, merchant eligibility, timeouts and amount limits).
CARD_DECLINE_REASON_CODES = (
    "CREDIT_LIMIT_EXCEEDED",
    "CREDIT_CHECK_FAILED",
    "FRAUD_SCORE_HIGH",
    "IDENTITY_UNVERIFIED",
    "PAYMENT_METHOD_EXPIRED",
    "PAYMENT_METHOD_MISSING",
    "MERCHANT_NOT_ELIGIBLE",
    "MERCHANT_CATEGORY_BLOCKED",
    "DECISION_TIMEOUT",
    "TOO_MANY_ACTIVE_PLANS",
    "AMOUNT_BELOW_MINIMUM",
    "AMOUNT_ABOVE_MAXIMUM",
)

MONTHLY_COLUMNS = "transaction_token string, transaction_date date, dropout_reason string"
CARD_COLUMNS = "attempt_id string, attempt_date date, reason_code string"


def declined_monthly_applications(
    orders: DataFrame,
    merchant_country: str = "US",
    start: str = "2023-07-01",
    end: str = "2023-07-31",
    reasons: Sequence[str] = DECLINE_REASONS,
    excluded_status_reasons: Sequence[str] = EXCLUDED_STATUS_REASONS,
) -> DataFrame:
    """Monthly-loan checkouts declined for payment or fraud reasons in a date range."""
    rows = orders.filter(
        (F.col("merchant_country") == merchant_country)
        & F.col("order_date").between(as_date(start), as_date(end))
        & (F.col("payment_type") == "PCL")
        & F.col("decline_reason").isin(*reasons)
        & ~F.col("status_reason").isin(*excluded_status_reasons)
    ).select(
        F.col("order_token").alias("transaction_token"),
        F.col("order_date").alias("transaction_date"),
        F.col("decline_reason").alias("dropout_reason"),
    )
    return conform(rows, MONTHLY_COLUMNS)


def card_attempt_date(epoch_ms: F.Column) -> F.Column:
    """Pacific date of an epoch-milliseconds card event time."""
    return F.to_date(convert_zone(epoch_millis_to_ts(epoch_ms), UTC, PACIFIC))


def declined_card_loans(
    account_events: DataFrame,
    country: str = "US",
    txn_types: Sequence[str] = ("AUTH",),
    start: str = "2024-06-01",
    end: str = "2024-08-30",
    reason_codes: Sequence[str] = CARD_DECLINE_REASON_CODES,
) -> DataFrame:
    """Anywhere-card purchases the lender declined for a credit-decision reason, per Pacific date.

    The Pacific date range is also stated as an exact range of the raw epoch
    milliseconds, which Spark pushes into the Parquet scan.
    """
    lo_ms = pacific_midnight_epoch(as_date(start)) * 1000
    hi_ms = pacific_midnight_epoch(as_date(end) + dt.timedelta(days=1)) * 1000
    rows = account_events.filter(
        (F.col("event_type") == "CARD_TRANSACTION")
        & (F.col("card_type") == "ANYWHERE")
        & (F.col("txn_state") == "DECL")
        & (F.col("processing_status") != "PEND")
        & (F.col("amount") > 0)
        & F.col("reason_code").isin(*reason_codes)
        & F.col("txn_type").isin(*txn_types)
        & (F.col("country_code") == country)
        & (F.col("event_epoch_ms") >= lo_ms)
        & (F.col("event_epoch_ms") < hi_ms)
    ).select(
        F.col("event_id").alias("attempt_id"),
        card_attempt_date(F.col("event_epoch_ms")).alias("attempt_date"),
        "reason_code",
    )
    return conform(rows, CARD_COLUMNS)


def declined_monthly_applications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return declined_monthly_applications(Tables(spark, source_dir).credit_orders)


def declined_card_loans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return declined_card_loans(Tables(spark, source_dir).account_events)


DECLINED_MONTHLY_APPLICATIONS_SQL = """
SELECT order_token AS transaction_token, order_date AS transaction_date, decline_reason AS dropout_reason
FROM credit_orders
WHERE merchant_country = 'US' AND order_date BETWEEN DATE '2023-07-01' AND DATE '2023-07-31'
  AND payment_type = 'PCL'
  AND decline_reason IN ('Invalid Payment details', 'Insufficient Funds', 'Risk - Fraud', 'Payment error')
  AND status_reason NOT IN ('TEST_TRANSACTION', 'DUPLICATE_ATTEMPT')
"""

DECLINED_CARD_LOANS_SQL = """
WITH d AS (
  SELECT event_id, reason_code,
         CAST(timezone('America/Los_Angeles',
              timezone('UTC', TIMESTAMP '1970-01-01 00:00:00' + to_milliseconds(event_epoch_ms))) AS DATE)
           AS attempt_date
  FROM account_events
  WHERE event_type = 'CARD_TRANSACTION' AND card_type = 'ANYWHERE' AND txn_state = 'DECL'
    AND processing_status <> 'PEND' AND amount > 0 AND txn_type IN ('AUTH') AND country_code = 'US'
    AND reason_code IN ('CREDIT_LIMIT_EXCEEDED', 'CREDIT_CHECK_FAILED', 'FRAUD_SCORE_HIGH',
      'IDENTITY_UNVERIFIED', 'PAYMENT_METHOD_EXPIRED', 'PAYMENT_METHOD_MISSING', 'MERCHANT_NOT_ELIGIBLE',
      'MERCHANT_CATEGORY_BLOCKED', 'DECISION_TIMEOUT', 'TOO_MANY_ACTIVE_PLANS', 'AMOUNT_BELOW_MINIMUM',
      'AMOUNT_ABOVE_MAXIMUM'))
SELECT event_id AS attempt_id, attempt_date, reason_code FROM d
WHERE attempt_date BETWEEN DATE '2024-06-01' AND DATE '2024-08-30'
"""
