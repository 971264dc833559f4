"""Consumer account state from the account event feed: subscriptions and self-exclusion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.columns import NEW_YORK, PACIFIC, convert_zone
from ledgerwise.operators.asof import earliest_on_or_after, with_latest_version
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.tables import Tables

SUBSCRIPTION_COLUMNS = (
    "consumer_uuid string, start_date date, end_date date, event_type string, event_date date, max_date date"
)
REACTIVATION_COLUMNS = "consumer_id bigint, event_ts timestamp_ntz, order_date date"
BREACH_COLUMNS = (
    "order_id bigint, consumer_id bigint, order_date date, order_amt decimal(18,2), excluded_ts timestamp_ntz, reactivated_ts timestamp_ntz"
)


def restrict_consumers(df: DataFrame, consumer_uuids: Sequence[str] | DataFrame | None) -> DataFrame:
    """Keep rows of the given consumers: None keeps all, a list filters, a DataFrame semi-joins."""
    if consumer_uuids is None:
        return df
    if isinstance(consumer_uuids, DataFrame):
        return df.join(consumer_uuids.select("consumer_uuid").distinct(), "consumer_uuid", "left_semi")
    return df.filter(F.col("consumer_uuid").isin(list(consumer_uuids)))


def subscription_latest(
    account_events: DataFrame,
    consumer_uuids: Sequence[str] | DataFrame | None = None,
    source_zone: str = NEW_YORK,
) -> DataFrame:
    """All distinct subscription events on each consumer's latest subscription event day.

    Event times are read as ``source_zone`` wall time and dated in Pacific time.
    Rows are made distinct first (a partially aggregated step), then each
    consumer's latest day comes from an aggregate joined back, so a consumer
    with a very long history is split by adaptive skew handling rather than
    sorted in one window task.
    """
    rows = restrict_consumers(account_events.filter(F.col("event_source") == "SUBSCRIPTION"), consumer_uuids)
    distinct_rows = rows.select(
        "consumer_uuid",
        "start_date",
        "end_date",
        "event_type",
        F.to_date(convert_zone(F.col("event_ts"), source_zone, PACIFIC)).alias("event_date"),
    ).distinct()
    latest = distinct_rows.groupBy("consumer_uuid").agg(F.max("event_date").alias("max_date"))
    result = distinct_rows.join(latest, "consumer_uuid").filter(F.col("event_date") == F.col("max_date"))
    return conform(result, SUBSCRIPTION_COLUMNS)


def self_exclusion_reactivations(
    account_events: DataFrame,
    consumers: DataFrame,
    orders: DataFrame,
    part_region: str = "US",
    years: Sequence[int] = (2022, 2023),
) -> DataFrame:
    """Reactivations after self-exclusion with the consumer's first order on or after that day.

    The order day comes from an as-of lookup over the consumer's distinct order
    days, so reactivations are never paired with every order of the consumer.
    """
    people = consumers.filter(F.col("part_region") == part_region).select("consumer_id", "consumer_uuid")
    reactivations = (
        account_events.filter(
            (F.col("event_source") == "SELF_EXCLUSION")
            & (F.col("event_type") == "REACTIVATED")
            & F.year("event_ts").isin(list(years))
        )
        .select("consumer_uuid", "event_ts")
        .join(people, "consumer_uuid")
        .select("consumer_id", "event_ts")
        .distinct()
    )
    order_days = orders.join(reactivations.select("consumer_id").distinct(), "consumer_id", "left_semi").select(
        "consumer_id", "order_date"
    )
    probes = reactivations.withColumn("event_day", F.to_date("event_ts"))
    result = earliest_on_or_after(probes, order_days, "consumer_id", "event_day", "order_date", "order_date")
    return conform(result, REACTIVATION_COLUMNS)


def exclusion_spans(account_events: DataFrame) -> DataFrame:
    """Each time a consumer was excluded: consumer_uuid, excluded_ts and reactivated_ts (NULL while in force).

    Excluding oneself again before reactivating starts no new span, so a consumer's spans never overlap.
    """
    events = (
        account_events.filter((F.col("event_source") == "SELF_EXCLUSION") & F.col("event_type").isin("EXCLUDED", "REACTIVATED"))
        .select("consumer_uuid", "event_ts", "event_type")
        .distinct()
    )
    # Backwards in time, and exclusions first: a reactivation at the same instant doesn't end one.
    later = Window.partitionBy("consumer_uuid").orderBy(F.desc("event_ts"), "event_type").rowsBetween(Window.unboundedPreceding, 0)
    end = F.min(F.when(F.col("event_type") == "REACTIVATED", F.col("event_ts"))).over(later)
    return (
        events.withColumn("reactivated_ts", end)
        .filter(F.col("event_type") == "EXCLUDED")
        .groupBy("consumer_uuid", "reactivated_ts")
        .agg(F.min("event_ts").alias("excluded_ts"))
    )


def self_exclusion_breaches(account_events: DataFrame, consumers: DataFrame, orders: DataFrame) -> DataFrame:
    """Approved orders of consumers who had excluded themselves, with the exclusion that they fell into.

    Orders on the first and last day of an exclusion don't count.  Order days, not orders, are looked up among the
    exclusions: only the latest one that began before a day can cover it.
    """
    spans = (
        exclusion_spans(account_events)
        .join(consumers.select("consumer_id", "consumer_uuid"), "consumer_uuid")
        .groupBy("consumer_id", F.date_add(F.to_date("excluded_ts"), 1).alias("order_date"))
        .agg(F.max(F.struct("excluded_ts", "reactivated_ts")).alias("span"))
    )
    approved = orders.filter(F.col("status") == "Approved").select("order_id", "consumer_id", "order_date", "order_amt")
    days = approved.select("consumer_id", "order_date").join(spans.select("consumer_id"), "consumer_id", "left_semi").distinct()
    covered = (
        with_latest_version(days, spans, "consumer_id", "order_date", ["span"])
        .select("consumer_id", "order_date", "span.*")
        .filter(F.col("excluded_ts").isNotNull())
        .filter(F.col("reactivated_ts").isNull() | (F.col("order_date") < F.to_date("reactivated_ts")))
    )
    return conform(approved.join(covered, ["consumer_id", "order_date"]), BREACH_COLUMNS)


def subscription_latest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return subscription_latest(Tables(spark, source_dir).account_events)


def self_exclusion_reactivations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return self_exclusion_reactivations(t.account_events, t.consumers, t.credit_orders)


def self_exclusion_breaches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return self_exclusion_breaches(t.account_events, t.consumers, t.credit_orders)


SUBSCRIPTION_LATEST_SQL = """
WITH rows AS (
  SELECT DISTINCT consumer_uuid, start_date, end_date, event_type,
         CAST(timezone('America/Los_Angeles', timezone('America/New_York', event_ts)) AS DATE) AS event_date
  FROM account_events WHERE event_source = 'SUBSCRIPTION'),
m AS (SELECT consumer_uuid, max(event_date) AS max_date FROM rows GROUP BY 1)
SELECT r.consumer_uuid, r.start_date, r.end_date, r.event_type, r.event_date, m.max_date
FROM rows r JOIN m ON r.consumer_uuid = m.consumer_uuid AND r.event_date = m.max_date
"""

SELF_EXCLUSION_REACTIVATIONS_SQL = """
WITH r AS (
  SELECT DISTINCT c.consumer_id, e.event_ts
  FROM account_events e JOIN consumers c ON e.consumer_uuid = c.consumer_uuid
  WHERE e.event_source = 'SELF_EXCLUSION' AND e.event_type = 'REACTIVATED'
    AND year(e.event_ts) IN (2022, 2023) AND c.part_region = 'US')
SELECT r.consumer_id, r.event_ts,
       (SELECT min(o.order_date) FROM credit_orders o
        WHERE o.consumer_id = r.consumer_id AND o.order_date >= CAST(r.event_ts AS DATE)) AS order_date
FROM r
"""

SELF_EXCLUSION_BREACHES_SQL = """
WITH spans AS (
  SELECT s.consumer_uuid, s.event_ts AS excluded_ts,
         (SELECT min(r.event_ts) FROM account_events r WHERE r.consumer_uuid = s.consumer_uuid AND r.event_source = 'SELF_EXCLUSION'
            AND r.event_type = 'REACTIVATED' AND r.event_ts > s.event_ts) AS reactivated_ts
  FROM account_events s WHERE s.event_source = 'SELF_EXCLUSION' AND s.event_type = 'EXCLUDED')
SELECT DISTINCT ON (o.order_id) o.order_id, o.consumer_id, o.order_date, o.order_amt, s.excluded_ts, s.reactivated_ts
FROM credit_orders o JOIN consumers c ON c.consumer_id = o.consumer_id JOIN spans s ON s.consumer_uuid = c.consumer_uuid
WHERE o.status = 'Approved' AND o.order_date > CAST(s.excluded_ts AS DATE)
  AND (s.reactivated_ts IS NULL OR o.order_date < CAST(s.reactivated_ts AS DATE))
ORDER BY o.order_id, s.excluded_ts
"""
