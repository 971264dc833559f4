"""Account-opening disclosure consent.

Consumers who had not ordered by the cutover must consent to the account-opening
disclosure.  Consent is collected by the first of: adding a card to a wallet,
creating a card (for consumers who transacted by card without adding one),
creating a billing agreement, or placing a first online order.  The status
report gives every consumer a status and, for consumers transacting without
consent, an outlier label.

Card and agreement times are UTC and are reported in the consumer's local time
(US and CA Pacific, AU Sydney, NZ Auckland, GB London; others none).

First-order milestones are computed once per run and shared by every candidate
source; candidate events are reduced per consumer before they meet the
consumer table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import as_date, ntz, utc_to_country_time
from ledgerwise.functions.products import CARD_SOURCES
from ledgerwise.operators.picks import first_per_key
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.sinks import store_report
from ledgerwise.sources.tables import Tables

CUTOVER = "2024-07-31"

MILESTONE_COLUMNS = (
    "consumer_id bigint, consumer_uuid string, first_online_ts timestamp_ntz, first_card_ts timestamp_ntz, "
    "first_card_date date, first_agreement_ts timestamp_ntz, first_agreement_date date, first_order_date date"
)
CONSENT_COLUMNS = "consumer_id bigint, consumer_uuid string, consent_source string, consent_ts timestamp_ntz"
STATUS_COLUMNS = (
    "consumer_id bigint, consumer_uuid string, country_code string, consent_source string, "
    "consent_ts timestamp_ntz, consent_status string, outlier_scenario string, first_order_date date, "
    "first_card_date date, first_agreement_date date, first_online_date date"
)


def first_order_milestones(orders: DataFrame, consumers: DataFrame) -> DataFrame:
    """Each consumer's first approved non-loan order overall and by channel (card, online, agreement)."""
    eligible = orders.filter(
        (F.col("status_id") == 1) & F.col("payment_type").isNotNull() & (F.col("payment_type") != "PCL")
    )
    card = F.col("source").isin(*CARD_SOURCES)
    other = F.col("source").isNotNull() & ~card
    online = other & F.col("agreement_id").isNull()
    agreement = other & F.col("agreement_id").isNotNull()
    per_consumer = eligible.groupBy("consumer_id").agg(
        F.min(F.when(online, F.col("order_ts"))).alias("first_online_ts"),
        F.min(F.when(card, F.col("order_ts"))).alias("first_card_ts"),
        F.min(F.when(card, F.col("order_date"))).alias("first_card_date"),
        F.min(F.when(agreement, F.col("order_ts"))).alias("first_agreement_ts"),
        F.min(F.when(agreement, F.col("order_date"))).alias("first_agreement_date"),
        F.min("order_date").alias("first_order_date"),
    )
    joined = per_consumer.join(consumers.select("consumer_id", "consumer_uuid"), "consumer_id")
    return conform(joined, MILESTONE_COLUMNS)


def new_consumers(consumers: DataFrame, milestones: DataFrame, cutover: str = CUTOVER) -> DataFrame:
    """Consumers with no first order or a first order after the cutover."""
    return (
        consumers.select("consumer_id", "consumer_uuid", "account_id", "country_code")
        .join(milestones.drop("consumer_uuid"), "consumer_id", "left")
        .filter(F.col("first_order_date").isNull() | (F.col("first_order_date") > as_date(cutover)))
    )


def _after_cutover_events(account_events: DataFrame, event_type: str, cutover: str) -> DataFrame:
    # Local dates after the cutover are all at or after the cutover's 00:00 UTC in any
    # zone, so this raw bound is safe and reaches the Parquet scan.
    return account_events.filter(
        (F.col("event_type") == event_type) & (F.col("event_ts") >= ntz(as_date(cutover)))
    )


def _card_consent(
    account_events: DataFrame,
    candidates: DataFrame,
    event_type: str,
    plus_label: str,
    instore_label: str,
    cutover: str,
) -> DataFrame:
    """First event per candidate and card kind on a local day after the cutover.

    The day is Pacific for US and CA cards; for others it is the consumer's own, who must live elsewhere.
    """
    card, home = F.col("card_country"), F.col("country_code")
    day_country = F.when(card.isin("US", "CA"), card).when(~home.isin("US", "CA"), home)
    rows = (
        _after_cutover_events(account_events, event_type, cutover)
        .select("consumer_uuid", "card_type", "event_ts", F.col("country_code").alias("card_country"))
        .join(candidates.select("consumer_id", "consumer_uuid", "country_code"), "consumer_uuid")
        .filter(F.to_date(utc_to_country_time(F.col("event_ts"), day_country)) > as_date(cutover))
        .withColumn("consent_source", F.when(F.col("card_type") == "ANYWHERE", plus_label).otherwise(instore_label))
        .groupBy("consumer_id", "consumer_uuid", "country_code", "consent_source")
        .agg(F.min("event_ts").alias("event_ts"))
    )
    return conform(
        rows.withColumn("consent_ts", utc_to_country_time(F.col("event_ts"), home)),
        CONSENT_COLUMNS,
    )


def consent_card_added(account_events: DataFrame, new: DataFrame, cutover: str = CUTOVER) -> DataFrame:
    """First card added to a wallet after the cutover, per new consumer and card kind."""
    return _card_consent(account_events, new, "ADD_TO_WALLET", "PLUS_CARD_ADDED", "INSTORE_CARD_ADDED", cutover)


def consent_card_created(
    account_events: DataFrame, new: DataFrame, card_added: DataFrame, cutover: str = CUTOVER
) -> DataFrame:
    """First card created after the cutover, for new card-transacting consumers who added no card."""
    added = card_added.filter(F.col("consent_ts").isNotNull()).select("consumer_id")
    eligible = new.filter(F.col("first_card_date") > as_date(cutover)).join(added, "consumer_id", "left_anti")
    return _card_consent(
        account_events, eligible, "CREATE_CARD", "PLUS_CARD_CREATED", "INSTORE_CARD_CREATED", cutover
    )


def consent_billing_agreement(account_events: DataFrame, new: DataFrame, cutover: str = CUTOVER) -> DataFrame:
    """First billing agreement created after the cutover (in the consumer's zone), per new consumer."""
    events = _after_cutover_events(account_events, "AGREEMENT_CREATED", cutover).select("account_id", "event_ts")
    local = (
        new.select("consumer_id", "consumer_uuid", "account_id", "country_code")
        .join(events, "account_id")
        .withColumn("local_ts", utc_to_country_time(F.col("event_ts"), F.col("country_code")))
        .filter(F.to_date("local_ts") > as_date(cutover))
    )
    rows = local.groupBy("consumer_id", "consumer_uuid").agg(F.min("local_ts").alias("consent_ts"))
    return conform(rows.withColumn("consent_source", F.lit("BILLING_AGREEMENT")), CONSENT_COLUMNS)


def earliest_consent(
    new: DataFrame,
    card_added: DataFrame,
    card_created: DataFrame,
    billing: DataFrame,
    cutover: str = CUTOVER,
) -> DataFrame:
    """Earliest consent candidate per consumer; a missing time counts as latest, ties by source."""
    online = new.filter(F.col("first_order_date") > as_date(cutover)).select(
        "consumer_id",
        "consumer_uuid",
        F.lit("BNPL_ONLINE").alias("consent_source"),
        F.col("first_online_ts").alias("consent_ts"),
    )
    candidates = card_added.unionByName(card_created).unionByName(billing).unionByName(online).distinct()
    first = first_per_key(
        candidates, ["consumer_uuid"], [F.col("consent_ts").asc_nulls_last(), F.col("consent_source").asc()]
    )
    return conform(first, CONSENT_COLUMNS)


def consent_status(consumers: DataFrame, milestones: DataFrame, earliest: DataFrame, cutover: str = CUTOVER):
    """Consent status of every consumer, with outlier labels for those transacting without consent."""
    cut = as_date(cutover)
    rows = (
        consumers.select("consumer_id", "consumer_uuid", "country_code")
        .join(earliest.select("consumer_id", "consent_source", "consent_ts"), "consumer_id", "left")
        .join(milestones.drop("consumer_uuid"), "consumer_id", "left")
    )
    transacting = (F.col("first_card_date") > cut) | (F.col("first_agreement_date") > cut)
    status = (
        F.when(F.col("consent_ts").isNotNull(), F.lit("CONSENT COLLECTED"))
        .when(F.col("first_order_date") <= cut, F.lit("PRE-EXISTING CUSTOMER"))
        .when(F.col("first_order_date").isNull(), F.lit("AWAITING CONSENT - NO ACTIVITY"))
        .when(transacting, F.lit("AWAITING CONSENT - TRANSACTING"))
        .otherwise(F.lit("UNKNOWN"))
    )
    awaiting = F.col("consent_status") == "AWAITING CONSENT - TRANSACTING"
    outlier = (
        F.when(awaiting & F.col("first_card_date").isNull(), F.lit("TRANSACTING UNDER BA"))
        .when(awaiting & F.col("first_agreement_date").isNull(), F.lit("TRANSACTING INSTORE"))
        .when(awaiting, F.lit("TRANSACTING INSTORE and under BA"))
    )
    result = (
        rows.withColumn("consent_source", F.when(F.col("consent_ts").isNotNull(), F.col("consent_source")))
        .withColumn("consent_status", status)
        .withColumn("outlier_scenario", outlier)
        .withColumn("first_online_date", F.to_date("first_online_ts"))
    )
    return conform(result, STATUS_COLUMNS)


CONSENT_EVENT_TYPES = ("ADD_TO_WALLET", "CREATE_CARD", "AGREEMENT_CREATED")


def consent_events(account_events: DataFrame, cutover: str = CUTOVER) -> DataFrame:
    """The account-feed rows any consent candidate can come from, read in one scan."""
    return account_events.filter(
        F.col("event_type").isin(*CONSENT_EVENT_TYPES) & (F.col("event_ts") >= ntz(as_date(cutover)))
    ).select("consumer_uuid", "account_id", "event_type", "event_ts", "card_type", "country_code")


class ConsentRun:
    """The consent pipeline over one source folder, sharing milestones and candidate events.

    With ``keep`` the milestones and the candidate events (a small slice of the
    account feed) are persisted, so the feed and the orders are each read once
    for all candidate sources.
    """

    def __init__(self, spark: SparkSession, source_dir: str, cutover: str = CUTOVER, keep: bool = False):
        t = Tables(spark, source_dir)
        self.consumers = t.consumers
        self.cutover = cutover
        milestones = first_order_milestones(t.credit_orders, t.consumers)
        events = consent_events(t.account_events, cutover)
        if keep:
            milestones = milestones.persist(StorageLevel.MEMORY_AND_DISK)
            events = events.persist(StorageLevel.MEMORY_AND_DISK)
        self.milestones, self.events = milestones, events
        self.new = new_consumers(self.consumers, self.milestones, cutover)

    def release(self) -> None:
        self.milestones.unpersist()
        self.events.unpersist()

    def card_added(self) -> DataFrame:
        # One DataFrame serves both the candidates and the card-created exclusion,
        # so the plan holds a single copy that Spark's exchange reuse can share.
        if not hasattr(self, "_card_added"):
            self._card_added = consent_card_added(self.events, self.new, self.cutover)
        return self._card_added

    def card_created(self) -> DataFrame:
        return consent_card_created(self.events, self.new, self.card_added(), self.cutover)

    def billing(self) -> DataFrame:
        return consent_billing_agreement(self.events, self.new, self.cutover)

    def earliest(self) -> DataFrame:
        return earliest_consent(self.new, self.card_added(), self.card_created(), self.billing(), self.cutover)

    def status(self) -> DataFrame:
        return consent_status(self.consumers, self.milestones, self.earliest(), self.cutover)


def first_order_milestones_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ConsentRun(spark, source_dir).milestones


def consent_card_added_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ConsentRun(spark, source_dir).card_added()


def consent_card_created_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ConsentRun(spark, source_dir).card_created()


def consent_billing_agreement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ConsentRun(spark, source_dir).billing()


def earliest_consent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ConsentRun(spark, source_dir).earliest()


def consent_status_job(spark: SparkSession, source_dir: str, cutover: str = CUTOVER) -> DataFrame:
    """Consent status of every consumer, committed as the ``consent_status`` table."""
    run = ConsentRun(spark, source_dir, cutover=cutover, keep=True)
    stored = store_report(spark, run.status(), "consent_status")
    run.release()
    return stored


def _zone_sql(country: str) -> str:
    return (
        f"CASE WHEN {country} IN ('US', 'CA') THEN 'America/Los_Angeles' WHEN {country} = 'AU' THEN "
        f"'Australia/Sydney' WHEN {country} = 'NZ' THEN 'Pacific/Auckland' WHEN {country} = 'GB' THEN "
        f"'Europe/London' END"
    )


def _local_sql(ts: str, country: str) -> str:
    return f"timezone({_zone_sql(country)}, timezone('UTC', {ts}))"


FIRST_ORDER_MILESTONES_SQL = """
SELECT o.consumer_id, c.consumer_uuid,
  min(CASE WHEN o.source NOT IN ('POS_CARD', 'POS_CARD_ONLINE', 'ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE')
            AND o.agreement_id IS NULL THEN o.order_ts END) AS first_online_ts,
  min(CASE WHEN o.source IN ('POS_CARD', 'POS_CARD_ONLINE', 'ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE')
           THEN o.order_ts END) AS first_card_ts,
  min(CASE WHEN o.source IN ('POS_CARD', 'POS_CARD_ONLINE', 'ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE')
           THEN o.order_date END) AS first_card_date,
  min(CASE WHEN o.source NOT IN ('POS_CARD', 'POS_CARD_ONLINE', 'ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE')
            AND o.agreement_id IS NOT NULL THEN o.order_ts END) AS first_agreement_ts,
  min(CASE WHEN o.source NOT IN ('POS_CARD', 'POS_CARD_ONLINE', 'ANYWHERE_CARD', 'ANYWHERE_CARD_ONLINE')
            AND o.agreement_id IS NOT NULL THEN o.order_date END) AS first_agreement_date,
  min(o.order_date) AS first_order_date
FROM credit_orders o JOIN consumers c ON o.consumer_id = c.consumer_id
WHERE o.status_id = 1 AND o.payment_type <> 'PCL'
GROUP BY 1, 2
"""

_NEW_CONSUMERS_SQL = f"""
SELECT c.consumer_id, c.consumer_uuid, c.account_id, c.country_code, m.first_card_date, m.first_online_ts,
       m.first_order_date
FROM consumers c LEFT JOIN ({FIRST_ORDER_MILESTONES_SQL}) m ON c.consumer_id = m.consumer_id
WHERE m.first_order_date IS NULL OR m.first_order_date > DATE '2024-07-31'
"""


def _card_consent_sql(event_type: str, plus: str, instore: str, extra: str = "") -> str:
    zone = """(CASE WHEN e.country_code IN ('US', 'CA') THEN e.country_code
                 WHEN n.country_code IN ('AU', 'NZ', 'GB') THEN n.country_code END)"""
    return f"""
WITH n AS ({_NEW_CONSUMERS_SQL})
SELECT n.consumer_id, n.consumer_uuid,
       CASE WHEN e.card_type = 'ANYWHERE' THEN '{plus}' ELSE '{instore}' END AS consent_source,
       {_local_sql('min(e.event_ts)', 'n.country_code')} AS consent_ts
FROM n JOIN account_events e ON n.consumer_uuid = e.consumer_uuid
WHERE e.event_type = '{event_type}'
  AND CAST({_local_sql('e.event_ts', zone)} AS DATE) > DATE '2024-07-31' {extra}
GROUP BY n.consumer_id, n.consumer_uuid, n.country_code, 3
"""


CONSENT_CARD_ADDED_SQL = _card_consent_sql("ADD_TO_WALLET", "PLUS_CARD_ADDED", "INSTORE_CARD_ADDED")

CONSENT_CARD_CREATED_SQL = _card_consent_sql(
    "CREATE_CARD",
    "PLUS_CARD_CREATED",
    "INSTORE_CARD_CREATED",
    f"""AND n.first_card_date > DATE '2024-07-31'
  AND n.consumer_id NOT IN (SELECT consumer_id FROM ({CONSENT_CARD_ADDED_SQL}) WHERE consent_ts IS NOT NULL)""",
)

CONSENT_BILLING_AGREEMENT_SQL = f"""
WITH n AS ({_NEW_CONSUMERS_SQL})
SELECT n.consumer_id, n.consumer_uuid, 'BILLING_AGREEMENT' AS consent_source,
       min({_local_sql('e.event_ts', 'n.country_code')}) AS consent_ts
FROM n JOIN account_events e ON n.account_id = e.account_id
WHERE e.event_type = 'AGREEMENT_CREATED'
  AND CAST({_local_sql('e.event_ts', 'n.country_code')} AS DATE) > DATE '2024-07-31'
GROUP BY 1, 2
"""

EARLIEST_CONSENT_SQL = f"""
WITH n AS ({_NEW_CONSUMERS_SQL}),
cand AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM ({CONSENT_CARD_ADDED_SQL})
    UNION ALL SELECT * FROM ({CONSENT_CARD_CREATED_SQL})
    UNION ALL SELECT * FROM ({CONSENT_BILLING_AGREEMENT_SQL})
    UNION ALL SELECT consumer_id, consumer_uuid, 'BNPL_ONLINE', first_online_ts FROM n
              WHERE first_order_date > DATE '2024-07-31')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY consumer_uuid
                               ORDER BY consent_ts ASC NULLS LAST, consent_source ASC) AS rnk FROM cand)
SELECT consumer_id, consumer_uuid, consent_source, consent_ts FROM ranked WHERE rnk = 1
"""

CONSENT_STATUS_SQL = f"""
WITH e AS ({EARLIEST_CONSENT_SQL}), m AS ({FIRST_ORDER_MILESTONES_SQL}),
base AS (
  SELECT c.consumer_id, c.consumer_uuid, c.country_code, e.consent_source, e.consent_ts,
         m.first_order_date, m.first_card_date, m.first_agreement_date, m.first_online_ts,
         CASE WHEN e.consent_ts IS NOT NULL THEN 'CONSENT COLLECTED'
              WHEN m.first_order_date <= DATE '2024-07-31' THEN 'PRE-EXISTING CUSTOMER'
              WHEN m.first_order_date IS NULL THEN 'AWAITING CONSENT - NO ACTIVITY'
              WHEN m.first_card_date > DATE '2024-07-31' OR m.first_agreement_date > DATE '2024-07-31'
                THEN 'AWAITING CONSENT - TRANSACTING'
              ELSE 'UNKNOWN' END AS consent_status
  FROM consumers c LEFT JOIN e ON c.consumer_id = e.consumer_id LEFT JOIN m ON c.consumer_id = m.consumer_id)
SELECT consumer_id, consumer_uuid, country_code,
       CASE WHEN consent_ts IS NOT NULL THEN consent_source END AS consent_source, consent_ts, consent_status,
       CASE WHEN consent_status = 'AWAITING CONSENT - TRANSACTING' AND first_card_date IS NULL
              THEN 'TRANSACTING UNDER BA'
            WHEN consent_status = 'AWAITING CONSENT - TRANSACTING' AND first_agreement_date IS NULL
              THEN 'TRANSACTING INSTORE'
            WHEN consent_status = 'AWAITING CONSENT - TRANSACTING' THEN 'TRANSACTING INSTORE and under BA'
       END AS outlier_scenario,
       first_order_date, first_card_date, first_agreement_date, CAST(first_online_ts AS DATE) AS first_online_date
FROM base
"""
