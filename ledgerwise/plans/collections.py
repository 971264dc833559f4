"""Debt collection: referrals to agencies, agency and direct payments, and their split.

A payment can pay several instalments and late fees; the ledger books one
PAYMENT or LATE_FEE_PAYMENT row per part.  Identical ledger rows (same payment,
instalment, amount and late fee) are counted once before summing, because the
two feeds that carry them overlap.

Two collections systems keep records.  The old one has a schedule of overdue
instalments, referral jobs and agencies per consumer, and payments made to it or
reported by agencies.  The current one has a feed of referrals and payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, remap_values
from ledgerwise.operators.joins import join_routed
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

# Launch of the current agency feed per currency.
AGENCY_FEED_LAUNCH = {"USD": "2023-10-17", "CAD": "2023-10-17"}
# Launch of the current referral feed per currency.
REFERRAL_FEED_LAUNCH = {"USD": "2023-09-07", "CAD": "2023-09-01"}
OLD_AGENCY_SOURCE = "Collections Service"
OLD_FEED_START = "2018-01-01"
OLD_DIRECT_START = "2023-01-01"

REFERRAL_COLUMNS = (
    "consumer_id bigint, instalment_id bigint, order_id bigint, order_date date, due_date date, "
    "currency string, agency string, consumer_status string, referral_ts timestamp_ntz, referral_principal decimal(38,2), "
    "referral_balance decimal(38,2)"
)

ALLOCATION_COLUMNS = "payment_id bigint, instalment_id bigint, currency string, amount_paid decimal(28,2)"
RECONCILIATION_COLUMNS = (
    "feed_id bigint, payment_id bigint, channel string, feed_amt decimal(18,2), ledger_amt decimal(28,2), outcome string"
)
COLLECTION_PAYMENT_COLUMNS = (
    "payment_id bigint, consumer_id bigint, payment_date date, currency string, channel string, "
    "instalment_id bigint, amount_paid decimal(28,2)"
)


def payment_allocation(
    ledger: DataFrame,
    part_region: str | None = "US",
    since: str | dt.date | None = None,
    by_currency: bool = False,
) -> DataFrame:
    """Amount of each payment applied to each instalment (NULL instalment is its own group).

    ``part_region`` None takes the ledgers of all regions.
    """
    rows = ledger.filter(F.col("event_type").isin("PAYMENT", "LATE_FEE_PAYMENT") & F.col("payment_id").isNotNull())
    if part_region is not None:
        rows = rows.filter(F.col("part_region") == part_region)
    if since is not None:
        rows = rows.filter(F.col("event_date") >= as_date(since))
    keys = ["payment_id", "instalment_id", "amount_paid", "late_fee_id"] + (["currency"] if by_currency else [])
    groups = ["payment_id", "instalment_id"] + (["currency"] if by_currency else [])
    summed = rows.select(*keys).distinct().groupBy(*groups).agg(F.sum("amount_paid").alias("amount_paid"))
    if not by_currency:
        summed = summed.withColumn("currency", F.lit(None).cast("string"))
    return conform(summed, ALLOCATION_COLUMNS)


def current_collection_payments(
    payments: DataFrame,
    ledger: DataFrame,
    part_region: str = "US",
    launch_dates: dict[str, str] | None = None,
) -> DataFrame:
    """Successful agency payments since the current feed launched, split over instalments."""
    launches = launch_dates or AGENCY_FEED_LAUNCH
    after_launch = F.lit(False)
    for currency, launch in launches.items():
        after_launch = after_launch | (
            (F.col("currency") == currency) & (F.col("completed_date") >= as_date(launch))
        )
    agency = payments.filter(
        (F.col("source") == "COLLECTIONS_SERVICE")
        & (F.col("status") == "Successful")
        & F.col("consumer_id").isNotNull()
        & after_launch
    ).select("payment_id", "consumer_id", F.col("completed_date").alias("payment_date"), "currency")
    split = payment_allocation(ledger, part_region, by_currency=True)
    rows = agency.join(split, ["payment_id", "currency"]).withColumn("channel", F.lit("AG"))
    return conform(rows, COLLECTION_PAYMENT_COLUMNS).distinct()


def collections_payment_reconciliation(
    records: DataFrame, payments: DataFrame, ledger: DataFrame, feed_start: str | dt.date = AGENCY_FEED_LAUNCH["USD"]
) -> DataFrame:
    """Payments of the current collections feed against the lender's own payments and ledger.

    Agencies report their receipt number, direct payments carry the payment id.
    Agency payments since ``feed_start`` that the feed lacks are listed too.
    """
    feed = (
        records.filter(F.col("record_type") == "PAYMENT")
        .dropDuplicates(["record_id"])
        .select(
            F.col("record_id").alias("feed_id"),
            F.when(F.col("source") == "COLLECTIONS_SERVICE", "AG").when(F.col("source").isNotNull(), "AP").alias("channel"),
            F.col("amount").alias("feed_amt"),
            "currency",
            "receipt_id",
            F.col("payment_id").alias("feed_payment_id"),
        )
    )
    own = payments.select("payment_id", "external_id", "status")
    keys = {"AG": ("receipt_id", "external_id"), "AP": ("feed_payment_id", "payment_id")}
    matches = join_routed(feed, own, F.col("channel"), keys, spread="feed_id").withColumn("missing", F.lit(False))
    expected = payments.filter(
        (F.col("source") == "COLLECTIONS_SERVICE")
        & (F.col("status") == "Successful")
        & (F.col("completed_date") >= as_date(feed_start))
    )
    missing = expected.join(matches.select("payment_id").distinct(), "payment_id", "left_anti").select(
        "payment_id", "currency", "status", F.lit(True).alias("missing")
    )
    both = matches.unionByName(missing, allowMissingColumns=True)
    totals = (
        payment_allocation(ledger, part_region=None, by_currency=True)
        .groupBy(F.col("payment_id").alias("paid_id"), F.col("currency").alias("paid_currency"))
        .agg(F.sum("amount_paid").alias("ledger_amt"))
    )
    compared = both.join(
        totals, (F.col("payment_id") == F.col("paid_id")) & (F.col("currency") == F.col("paid_currency")), "left"
    )
    outcome = (
        F.when(F.col("missing"), "MISSING FROM FEED")
        .when(F.col("payment_id").isNull(), "NO PAYMENT")
        .when(~F.col("status").eqNullSafe("Successful"), "NOT SUCCESSFUL")
        .when(F.col("ledger_amt").isNull(), "NOT ALLOCATED")
        .when(F.col("feed_amt") == F.col("ledger_amt"), "MATCHED")
        .otherwise("AMOUNT DIFFERS")
    )
    return conform(compared.withColumn("outcome", outcome), RECONCILIATION_COLUMNS)


def _launched(launches: dict[str, str], day: Column) -> Column:
    ok = F.lit(False)
    for currency, launch in launches.items():
        ok = ok | ((F.col("currency") == currency) & (day >= as_date(launch)))
    return ok


def _due_dates(ledger: DataFrame, part_region: str) -> DataFrame:
    """Latest due date of every instalment on the region's ledger."""
    rows = ledger.filter((F.col("part_region") == part_region) & F.col("instalment_id").isNotNull())
    return rows.groupBy("instalment_id").agg(F.max("due_date").alias("due_date"))


def legacy_referrals(records: DataFrame, ledger: DataFrame, orders: DataFrame, region: str = "US") -> DataFrame:
    """Overdue instalments of consumers whom the old collections system referred to an agency.

    The referral time is the consumer's first job.  A consumer with several
    agencies has a row for each; agency names are lower-cased.
    """
    own = records.filter(F.col("data_region") == region)
    overdue = (
        own.filter((F.col("record_type") == "LEGACY_SCHEDULE") & (F.col("amount_overdue") > 0))
        .groupBy("order_id", "instalment_id", "currency")
        .agg(
            F.max("amount_overdue").alias("referral_principal"),
            F.max(F.col("amount_overdue") + F.coalesce("late_fee_overdue", F.lit(0))).alias("referral_balance"),
        )
    )
    jobs = own.filter(F.col("record_type") == "LEGACY_JOB").groupBy("consumer_id").agg(F.min("opened_ts").alias("referral_ts"))
    agencies = (
        own.filter(F.col("record_type") == "LEGACY_AGENCY_LINK").select("consumer_id", F.lower("agency").alias("agency")).distinct()
    )
    rows = (
        overdue.join(orders.select("order_id", "consumer_id", "order_date"), "order_id")
        .join(jobs, "consumer_id")
        .join(agencies, "consumer_id")
        .join(_due_dates(ledger, region), "instalment_id")
        .withColumn("consumer_status", F.lit(None))
    )
    return conform(rows, REFERRAL_COLUMNS)


def current_referrals(
    records: DataFrame,
    ledger: DataFrame,
    orders: DataFrame,
    part_region: str = "US",
    launch_dates: dict[str, str] | None = None,
    agency_aliases: dict[str, str] | None = None,
) -> DataFrame:
    """Short-term instalments that the current feed referred since each currency's launch.

    Referrals with an exclusion reason are left out, repeated ones count once.
    ``agency_aliases`` renames agencies that reach the feed under another name.
    """
    feed = records.filter(
        (F.col("record_type") == "REFERRAL")
        & F.col("exclusion_reason").isNull()
        & _launched(launch_dates or REFERRAL_FEED_LAUNCH, F.to_date("referral_ts"))
    ).select(
        "consumer_id", "order_id", "instalment_id", "currency", "consumer_status", "referral_ts",
        remap_values(F.col("agency"), equal=agency_aliases).alias("agency"),
        F.col("principal_amt").alias("referral_principal"),
        F.col("balance_amt").alias("referral_balance"),
    )
    short_term = orders.filter(F.col("payment_type") == "PBI").select("order_id", "order_date")
    rows = feed.distinct().join(short_term, "order_id").join(_due_dates(ledger, part_region), "instalment_id")
    return conform(rows, REFERRAL_COLUMNS)


def legacy_collection_payments(
    records: DataFrame, payments: DataFrame, ledger: DataFrame, part_region: str = "US"
) -> DataFrame:
    """Payments to the old collections system, split over the instalments they paid.

    Direct payments (AP, from 2023) carry the payment's id.  Agency payments (AG, from
    2018) are matched on receipt and consumer to a successful payment of the old
    feed; marks around the consumer's number are ignored.
    """
    own = records.filter(F.col("part_region") == part_region)
    direct = own.filter(
        (F.col("record_type") == "LEGACY_DIRECT_PAYMENT") & (F.col("payment_date") >= as_date(OLD_DIRECT_START))
    ).select("payment_id", "consumer_id", "payment_date", "currency", F.lit("AP").alias("channel"))
    reported = own.filter(
        (F.col("record_type") == "LEGACY_AGENCY_PAYMENT") & (F.col("payment_date") >= as_date(OLD_FEED_START))
    ).select(
        F.col("receipt_id").alias("external_id"),
        F.regexp_replace("consumer_ref", "[^0-9]", "").try_cast("bigint").alias("consumer_id"),
        "payment_date",
    )
    received = payments.filter(
        (F.col("status") == "Successful") & (F.col("source") == OLD_AGENCY_SOURCE) & (F.col("part_region") == part_region)
    ).select("payment_id", "external_id", "consumer_id", "currency")
    agency = reported.join(received, ["external_id", "consumer_id"]).select(
        "payment_id", "consumer_id", "payment_date", "currency", F.lit("AG").alias("channel")
    )
    split = payment_allocation(ledger, part_region, since=OLD_FEED_START).drop("currency")
    return conform(agency.unionByName(direct).distinct().join(split, "payment_id"), COLLECTION_PAYMENT_COLUMNS)


RECOVERY_DAYS = (30, 60, 90)
RECOVERY_COLUMNS = (
    "referral_month date, currency string, referred_instalments bigint, referred_balance decimal(38,2), "
    "recovered_30 decimal(38,2), recovered_60 decimal(38,2), recovered_90 decimal(38,2), "
    "share_30 decimal(9,4), share_60 decimal(9,4), share_90 decimal(9,4)"
)


def collections_recovery(referrals: DataFrame, payments: DataFrame, ledger: DataFrame, part_region: str = "US"):
    """How much of each month's referred balance successful payments recovered within 30, 60 and 90 days.

    An instalment of ``referrals`` counts once, with its first referral.
    Recovered amounts are the instalment's payment parts (agency or direct) from
    successful payments completed after the referral day and within the
    horizon, capped at the instalment's referral balance.  Payment parts are
    reduced per instalment and horizon before the monthly totals.
    """
    parts = payment_allocation(ledger, part_region).filter(F.col("instalment_id").isNotNull())
    paid = (
        payments.filter((F.col("status") == "Successful") & F.col("completed_date").isNotNull())
        .select("payment_id", "completed_date")
        .join(parts.select("payment_id", "instalment_id", "amount_paid"), "payment_id")
    )
    first = F.min(F.struct("referral_ts", "referral_balance", "currency")).alias("first")
    base = (
        referrals.filter(F.col("referral_balance") > 0).groupBy("instalment_id").agg(first)
        .select("instalment_id", "first.currency", "first.referral_balance", F.to_date("first.referral_ts").alias("referral_day"))
    )
    days_after = F.datediff(F.col("completed_date"), F.col("referral_day"))
    recovered = (
        paid.join(base.select("instalment_id", "referral_day"), "instalment_id")
        .filter(days_after > 0)
        .groupBy("instalment_id")
        .agg(*[F.sum(F.when(days_after <= d, F.col("amount_paid"))).alias(f"paid_{d}") for d in RECOVERY_DAYS])
    )
    capped = base.join(recovered, "instalment_id", "left").select(
        F.trunc("referral_day", "month").alias("referral_month"),
        "currency",
        "referral_balance",
        *[
            F.least(F.coalesce(F.col(f"paid_{d}"), F.lit(0)), F.col("referral_balance")).alias(f"recovered_{d}")
            for d in RECOVERY_DAYS
        ],
    )
    monthly = capped.groupBy("referral_month", "currency").agg(
        F.count(F.lit(1)).alias("referred_instalments"),
        F.sum("referral_balance").alias("referred_balance"),
        *[F.sum(f"recovered_{d}").alias(f"recovered_{d}") for d in RECOVERY_DAYS],
    )
    for d in RECOVERY_DAYS:
        monthly = monthly.withColumn(f"share_{d}", F.round(F.col(f"recovered_{d}").cast("double") / F.col("referred_balance"), 4))
    return conform(monthly, RECOVERY_COLUMNS).orderBy("referral_month", "currency")


def collections_recovery_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    referrals = current_referrals(t.collection_records, t.instalment_events, t.credit_orders)
    return collections_recovery(referrals, t.payments, t.instalment_events)


def collections_payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return collections_payment_reconciliation(t.collection_records, t.payments, t.instalment_events)


def legacy_referrals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return legacy_referrals(t.collection_records, t.instalment_events, t.credit_orders)


def current_referrals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return current_referrals(t.collection_records, t.instalment_events, t.credit_orders)


def legacy_collection_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return legacy_collection_payments(t.collection_records, t.payments, t.instalment_events)


def payment_allocation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_allocation(Tables(spark, source_dir).instalment_events)


def current_collection_payments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return current_collection_payments(t.payments, t.instalment_events)


def _allocation_sql(by_currency: bool) -> str:
    cur = ", currency" if by_currency else ""
    out = "currency" if by_currency else "CAST(NULL AS VARCHAR) AS currency"
    return f"""
SELECT payment_id, instalment_id, {out}, CAST(sum(amount_paid) AS DECIMAL(28,2)) AS amount_paid
FROM (SELECT DISTINCT payment_id, instalment_id, amount_paid, late_fee_id{cur}
      FROM instalment_events
      WHERE part_region = 'US' AND event_type IN ('PAYMENT', 'LATE_FEE_PAYMENT') AND payment_id IS NOT NULL)
GROUP BY payment_id, instalment_id{cur}
"""


PAYMENT_ALLOCATION_SQL = _allocation_sql(False)

COLLECTIONS_PAYMENT_RECONCILIATION_SQL = """
WITH feed AS (
  SELECT DISTINCT record_id, amount, currency, receipt_id, payment_id,
         CASE WHEN source = 'COLLECTIONS_SERVICE' THEN 'AG' WHEN source IS NOT NULL THEN 'AP' END AS channel
  FROM collection_records WHERE record_type = 'PAYMENT'),
paired AS (
  SELECT f.record_id, f.channel, f.amount, f.currency, p.payment_id, p.status
  FROM feed f LEFT JOIN payments p
    ON (f.channel = 'AG' AND f.receipt_id = p.external_id) OR (f.channel = 'AP' AND f.payment_id = p.payment_id)),
ledger AS (
  SELECT payment_id, currency, CAST(sum(amount_paid) AS DECIMAL(28,2)) AS amt
  FROM (SELECT DISTINCT payment_id, instalment_id, amount_paid, late_fee_id, currency FROM instalment_events
        WHERE event_type IN ('PAYMENT', 'LATE_FEE_PAYMENT') AND payment_id IS NOT NULL)
  GROUP BY payment_id, currency)
SELECT x.record_id AS feed_id, x.payment_id, x.channel, x.amount AS feed_amt, l.amt AS ledger_amt,
       CASE WHEN x.payment_id IS NULL THEN 'NO PAYMENT' WHEN x.status IS DISTINCT FROM 'Successful' THEN 'NOT SUCCESSFUL'
            WHEN l.amt IS NULL THEN 'NOT ALLOCATED' WHEN x.amount IS DISTINCT FROM l.amt THEN 'AMOUNT DIFFERS'
            ELSE 'MATCHED' END AS outcome
FROM paired x LEFT JOIN ledger l ON x.payment_id = l.payment_id AND x.currency = l.currency
UNION ALL
SELECT NULL, p.payment_id, NULL, NULL, l.amt, 'MISSING FROM FEED'
FROM payments p LEFT JOIN ledger l ON p.payment_id = l.payment_id AND p.currency = l.currency
WHERE p.source = 'COLLECTIONS_SERVICE' AND p.status = 'Successful' AND p.completed_date >= DATE '2023-10-17'
  AND NOT EXISTS (SELECT 1 FROM paired x WHERE x.payment_id = p.payment_id)
"""

CURRENT_COLLECTION_PAYMENTS_SQL = f"""
SELECT DISTINCT p.payment_id, p.consumer_id, p.completed_date AS payment_date, p.currency, 'AG' AS channel,
       a.instalment_id, a.amount_paid
FROM payments p JOIN ({_allocation_sql(True)}) a ON p.payment_id = a.payment_id AND p.currency = a.currency
WHERE p.source = 'COLLECTIONS_SERVICE' AND p.status = 'Successful' AND p.consumer_id IS NOT NULL
  AND ((p.currency = 'USD' AND p.completed_date >= DATE '2023-10-17')
    OR (p.currency = 'CAD' AND p.completed_date >= DATE '2023-10-17'))
"""


_DUE_SQL = "SELECT instalment_id, max(due_date) AS due_date FROM instalment_events WHERE part_region = 'US' GROUP BY 1"

LEGACY_REFERRALS_SQL = f"""
WITH own AS (SELECT * FROM collection_records WHERE data_region = 'US')
SELECT o.consumer_id, s.instalment_id, s.order_id, o.order_date, i.due_date, s.currency, lower(a.agency) AS agency,
       CAST(NULL AS VARCHAR) AS consumer_status, min(j.opened_ts) AS referral_ts,
       CAST(max(s.amount_overdue) AS DECIMAL(38,2)) AS referral_principal,
       CAST(max(s.amount_overdue + coalesce(s.late_fee_overdue, 0)) AS DECIMAL(38,2)) AS referral_balance
FROM own s
JOIN credit_orders o ON s.order_id = o.order_id
JOIN own j ON j.record_type = 'LEGACY_JOB' AND j.consumer_id = o.consumer_id
JOIN own a ON a.record_type = 'LEGACY_AGENCY_LINK' AND a.consumer_id = o.consumer_id
JOIN ({_DUE_SQL}) i ON s.instalment_id = i.instalment_id
WHERE s.record_type = 'LEGACY_SCHEDULE' AND s.amount_overdue > 0
GROUP BY ALL
"""

CURRENT_REFERRALS_SQL = f"""
SELECT DISTINCT r.consumer_id, r.instalment_id, r.order_id, o.order_date, i.due_date, r.currency, r.agency,
       r.consumer_status, r.referral_ts, CAST(r.principal_amt AS DECIMAL(38,2)) AS referral_principal,
       CAST(r.balance_amt AS DECIMAL(38,2)) AS referral_balance
FROM collection_records r
JOIN credit_orders o ON r.order_id = o.order_id AND o.payment_type = 'PBI'
JOIN ({_DUE_SQL}) i ON r.instalment_id = i.instalment_id
WHERE r.record_type = 'REFERRAL' AND r.exclusion_reason IS NULL
  AND CAST(r.referral_ts AS DATE) >= CASE r.currency WHEN 'USD' THEN DATE '2023-09-07' WHEN 'CAD' THEN DATE '2023-09-01' END
"""

LEGACY_COLLECTION_PAYMENTS_SQL = """
WITH paid AS (
  SELECT payment_id, instalment_id, CAST(sum(amount_paid) AS DECIMAL(28,2)) AS amount_paid FROM (
    SELECT DISTINCT payment_id, instalment_id, amount_paid, late_fee_id FROM instalment_events
    WHERE part_region = 'US' AND event_type IN ('PAYMENT', 'LATE_FEE_PAYMENT') AND event_date >= DATE '2018-01-01')
  WHERE payment_id IS NOT NULL GROUP BY 1, 2),
collected AS (
  SELECT payment_id, consumer_id, payment_date, currency, 'AP' AS channel FROM collection_records
  WHERE record_type = 'LEGACY_DIRECT_PAYMENT' AND part_region = 'US' AND payment_date >= DATE '2023-01-01'
  UNION
  SELECT p.payment_id, p.consumer_id, r.payment_date, p.currency, 'AG' FROM collection_records r
  JOIN payments p ON r.receipt_id = p.external_id
    AND try_cast(regexp_replace(r.consumer_ref, '[^0-9]', '', 'g') AS BIGINT) = p.consumer_id
  WHERE r.record_type = 'LEGACY_AGENCY_PAYMENT' AND r.part_region = 'US' AND r.payment_date >= DATE '2018-01-01'
    AND p.part_region = 'US' AND p.status = 'Successful' AND p.source = 'Collections Service')
SELECT c.payment_id, c.consumer_id, c.payment_date, c.currency, c.channel, d.instalment_id, d.amount_paid
FROM collected c JOIN paid d ON c.payment_id = d.payment_id
"""

COLLECTIONS_RECOVERY_SQL = f"""
WITH ref AS ({CURRENT_REFERRALS_SQL}),
parts AS (
  SELECT payment_id, instalment_id, sum(amount_paid) AS amount_paid
  FROM (SELECT DISTINCT payment_id, instalment_id, amount_paid, late_fee_id FROM instalment_events
        WHERE part_region = 'US' AND event_type IN ('PAYMENT', 'LATE_FEE_PAYMENT') AND payment_id IS NOT NULL)
  WHERE instalment_id IS NOT NULL
  GROUP BY 1, 2),
base AS (
  SELECT instalment_id, currency, referral_balance, CAST(referral_ts AS DATE) AS referral_day
  FROM ref WHERE referral_balance > 0
  QUALIFY row_number() OVER (PARTITION BY instalment_id ORDER BY referral_ts, referral_balance, currency) = 1),
rec AS (
  SELECT b.instalment_id,
         sum(CASE WHEN p.completed_date - b.referral_day <= 30 THEN s.amount_paid END) AS paid_30,
         sum(CASE WHEN p.completed_date - b.referral_day <= 60 THEN s.amount_paid END) AS paid_60,
         sum(CASE WHEN p.completed_date - b.referral_day <= 90 THEN s.amount_paid END) AS paid_90
  FROM base b JOIN parts s ON b.instalment_id = s.instalment_id
  JOIN payments p ON s.payment_id = p.payment_id
  WHERE p.status = 'Successful' AND p.completed_date IS NOT NULL AND p.completed_date - b.referral_day > 0
  GROUP BY 1),
capped AS (
  SELECT CAST(date_trunc('month', b.referral_day) AS DATE) AS referral_month, b.currency, b.referral_balance,
         least(coalesce(r.paid_30, 0), b.referral_balance) AS recovered_30,
         least(coalesce(r.paid_60, 0), b.referral_balance) AS recovered_60,
         least(coalesce(r.paid_90, 0), b.referral_balance) AS recovered_90
  FROM base b LEFT JOIN rec r ON b.instalment_id = r.instalment_id)
SELECT referral_month, currency, count(*) AS referred_instalments,
       CAST(sum(referral_balance) AS DECIMAL(38,2)) AS referred_balance,
       CAST(sum(recovered_30) AS DECIMAL(38,2)) AS recovered_30,
       CAST(sum(recovered_60) AS DECIMAL(38,2)) AS recovered_60,
       CAST(sum(recovered_90) AS DECIMAL(38,2)) AS recovered_90,
       CAST(round(sum(recovered_30) / sum(referral_balance), 4) AS DECIMAL(9,4)) AS share_30,
       CAST(round(sum(recovered_60) / sum(referral_balance), 4) AS DECIMAL(9,4)) AS share_60,
       CAST(round(sum(recovered_90) / sum(referral_balance), 4) AS DECIMAL(9,4)) AS share_90
FROM capped GROUP BY 1, 2 ORDER BY 1, 2
"""
