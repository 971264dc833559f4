"""Loading raw feeds into clean tables.

Ledger files are checked row by row; a row breaking a rule goes to a
quarantine table under the first rule it breaks, exact copies beyond the first
are quarantined as duplicates, and the rest are written to the clean ledger
partitioned by data region and event month.  The account feed is reduced to one
row per event id (the earliest arrival) and written partitioned by event
source and month, with flags for late arrivals and unknown consumers.

Both jobs commit new table versions (a re-run replaces, never appends) and
compute their count reports from what they committed.

Writing partitioned tables: rows are hash-partitioned on the table's partition
columns plus a *slice* derived from the row itself, so each partition folder is
written by a bounded number of tasks (a month holding a third of the data is
spread over ``slices`` tasks instead of one) and no task opens files for every
folder.  For the ledger, the slice is also a grouping key of the exact-copy
check, so that aggregate reuses the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.session import wide_shuffle
from ledgerwise.sources.schemas import SCHEMAS, conform
from ledgerwise.sources.sinks import commit_table, publish_parts, read_version, report_target
from ledgerwise.sources.tables import Tables

# Ledger event types and the amount column each must carry.
AMOUNT_OF_TYPE = {
    "INVOICED": ("amount_invoiced",),
    "OVERAGE": ("amount_invoiced",),
    "LATE_FEE": ("amount_invoiced",),
    "PAYMENT": ("amount_paid",),
    "LATE_FEE_PAYMENT": ("amount_paid",),
    "DISCOUNT": ("amount_paid",),
    "ADJUSTMENT": ("amount_paid",),
    "Write Off": ("amount_written_off",),
    "REFUNDED": ("refunded_before_payment", "refunded_after_payment"),
}
LEDGER_RULES = ("unknown_type", "missing_amount", "missing_currency", "duplicate")

LEDGER_REPORT_COLUMNS = "rule string, rows bigint"
ACCOUNT_REPORT_COLUMNS = (
    "event_source string, received bigint, duplicates bigint, late bigint, orphans bigint, kept bigint"
)


def default_slices(spark: SparkSession) -> int:
    """Slices per partition folder: an eighth of the shuffle partitions, at least one."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) // 8)


def row_slice(columns: list[str], slices: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(slices)).cast("int")


def ledger_rule() -> Column:
    """First rule a ledger row breaks among type, amount and currency; NULL if none."""
    missing_amount = F.lit(False)
    for event_type, columns in AMOUNT_OF_TYPE.items():
        all_null = F.lit(True)
        for c in columns:
            all_null = all_null & F.col(c).isNull()
        missing_amount = missing_amount | ((F.col("event_type") == event_type) & all_null)
    return (
        F.when(
            F.col("event_type").isNull() | ~F.col("event_type").isin(*AMOUNT_OF_TYPE), F.lit("unknown_type")
        )
        .when(missing_amount, F.lit("missing_amount"))
        .when(F.col("currency").isNull(), F.lit("missing_currency"))
    )


def classify_ledger(ledger: DataFrame, slices: int) -> DataFrame:
    """Distinct ledger rows with ``copies``, ``rule`` and the partition columns."""
    columns = SCHEMAS["instalment_events"].fieldNames()
    keyed = ledger.withColumn("event_month", F.date_format("event_date", "yyyy-MM")).withColumn(
        "slice", row_slice(columns, slices)
    )
    grouped = (
        keyed.repartition(wide_shuffle(ledger.sparkSession), "data_region", "event_month", "slice")
        .groupBy(*columns, "event_month", "slice")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return grouped.withColumn("rule", ledger_rule())


def ledger_parts(classified: DataFrame) -> DataFrame:
    """Rows of the clean ledger and of the quarantine, told apart by ``part``.

    Quarantined rows carry the ``rule`` they break.  ``copies`` says for how many input rows a row
    stands: 1 in the clean ledger, where further copies of a row are quarantined as duplicates.
    """

    def entry(part: str, rule: Column, copies: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), rule.alias("rule"), copies.cast("long").alias("copies"))

    rule, copies = F.col("rule"), F.col("copies")
    clean = entry("clean", F.lit(None).cast("string"), F.lit(1))
    parts = (
        F.when(rule.isNotNull(), F.array(entry("quarantine", rule, copies)))
        .when(copies == 1, F.array(clean))
        .otherwise(F.array(clean, entry("quarantine", F.lit("duplicate"), copies - 1)))
    )
    return classified.select(*SCHEMAS["instalment_events"].fieldNames(), "event_month", F.inline(parts))


def ledger_rule_counts(parts: DataFrame) -> DataFrame:
    """One row per rule plus 'clean' with its number of input rows (0 when none)."""
    rules = parts.sparkSession.createDataFrame([(r,) for r in (*LEDGER_RULES, "clean")], "rule string")
    counted = parts.groupBy(F.coalesce("rule", F.lit("clean")).alias("rule")).agg(F.sum("copies").alias("rows"))
    report = F.broadcast(rules).join(counted, "rule", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return conform(report, LEDGER_REPORT_COLUMNS)


def ledger_ingest(spark: SparkSession, source_dir: str, slices: int | None = None) -> DataFrame:
    """Load the ledger into the tables ``ledger_clean`` and ``ledger_quarantine``; return row counts per rule.

    Both are written in one pass, partitioned by region and month, and then published as new versions,
    the clean rows last.  Fails before any work when the input lacks a declared column.
    """
    ledger = Tables(spark, source_dir).instalment_events
    parts = ledger_parts(classify_ledger(ledger, slices or default_slices(spark)))
    written = commit_table(parts, report_target(spark, "ledger_load"), ["part", "data_region", "event_month"])
    targets = {part: report_target(spark, f"ledger_{part}") for part in ("quarantine", "clean")}
    tables = publish_parts(spark, written, "part", targets)
    quarantined, clean = (read_version(spark, path, parts.drop("part").schema) for path in tables.values())
    return ledger_rule_counts(quarantined.unionByName(clean))


def event_place(slices: int) -> Column:
    """Number shared by the account events that one task writes: those of a source, a month and a slice."""
    return F.hash("event_source", F.date_format("event_ts", "yyyy-MM"), row_slice(["event_id"], slices))


def deduplicate_account_events(events: DataFrame, consumers: DataFrame, slices: int) -> DataFrame:
    """One row per event id (earliest arrival) with copies, late-arrival and orphan flags, placed for writing.

    Only ids go to the consumers to be looked up.  The unknown ones come back to the places where their events are
    written, so whole events are shuffled no more than for finding copies and for writing.
    """
    columns = SCHEMAS["account_events"].fieldNames()
    payload = [c for c in columns if c != "event_id"]
    first = events.groupBy("event_id").agg(
        F.min(F.struct("loaded_ts", *[c for c in payload if c != "loaded_ts"])).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    place = event_place(slices)
    unknown = events.select("consumer_uuid", place.alias("place"), F.lit(True).alias("unknown")).join(
        consumers.select("consumer_uuid"), "consumer_uuid", "left_anti"
    )
    placed = first.select("event_id", "first.*", "copies").withColumn("place", place).unionByName(unknown, allowMissingColumns=True)
    # The rows of unknown ids come first among those of their consumer.
    of_consumer = Window.partitionBy("place", "consumer_uuid").orderBy(F.col("unknown").desc_nulls_last())
    return (
        placed.repartition("place")
        .withColumn("orphan", F.first("unknown").over(of_consumer.rowsBetween(Window.unboundedPreceding, 0)).isNotNull())
        .filter(F.col("copies").isNotNull())
        .withColumn("late_arrival", F.col("loaded_ts") > F.timestamp_add("DAY", F.lit(1), F.col("event_ts")))
        .withColumn("event_month", F.date_format("event_ts", "yyyy-MM"))
        .select(*columns, "copies", "late_arrival", "orphan", "event_month")
    )


def account_ingest_counts(stored: DataFrame) -> DataFrame:
    report = stored.groupBy("event_source").agg(
        F.sum("copies").alias("received"),
        F.sum(F.col("copies") - 1).alias("duplicates"),
        F.count_if(F.col("late_arrival")).alias("late"),
        F.count_if(F.col("orphan")).alias("orphans"),
        F.count(F.lit(1)).alias("kept"),
    )
    return conform(report, ACCOUNT_REPORT_COLUMNS)


def account_events_ingest(spark: SparkSession, source_dir: str, slices: int | None = None) -> DataFrame:
    """Load the account feed into a deduplicated table; return per-source counts."""
    t = Tables(spark, source_dir)
    deduped = deduplicate_account_events(t.account_events, t.consumers, slices or default_slices(spark))
    path = commit_table(deduped, report_target(spark, "account_events_clean"), ["event_source", "event_month"])
    stored = read_version(spark, path, deduped.schema)
    return account_ingest_counts(stored)


LEDGER_INGEST_SQL = """
WITH typed AS (
  SELECT *,
    CASE WHEN event_type IS NULL OR event_type NOT IN ('INVOICED', 'OVERAGE', 'PAYMENT', 'REFUNDED', 'DISCOUNT',
              'Write Off', 'LATE_FEE', 'LATE_FEE_PAYMENT', 'ADJUSTMENT') THEN 'unknown_type'
         WHEN (event_type IN ('INVOICED', 'OVERAGE', 'LATE_FEE') AND amount_invoiced IS NULL)
           OR (event_type IN ('PAYMENT', 'LATE_FEE_PAYMENT', 'DISCOUNT', 'ADJUSTMENT') AND amount_paid IS NULL)
           OR (event_type = 'Write Off' AND amount_written_off IS NULL)
           OR (event_type = 'REFUNDED' AND refunded_before_payment IS NULL AND refunded_after_payment IS NULL)
           THEN 'missing_amount'
         WHEN currency IS NULL THEN 'missing_currency' END AS broken
  FROM instalment_events),
grouped AS (SELECT *, count(*) AS n FROM typed GROUP BY ALL),
counted AS (
  SELECT broken AS rule, sum(n) AS rows FROM grouped WHERE broken IS NOT NULL GROUP BY 1
  UNION ALL SELECT 'duplicate', sum(n - 1) FROM grouped WHERE broken IS NULL
  UNION ALL SELECT 'clean', count(*) FROM grouped WHERE broken IS NULL),
rules AS (SELECT unnest(['unknown_type', 'missing_amount', 'missing_currency', 'duplicate', 'clean']) AS rule)
SELECT r.rule, CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS rows FROM rules r LEFT JOIN counted c ON r.rule = c.rule
GROUP BY r.rule
"""

ACCOUNT_EVENTS_INGEST_SQL = """
WITH per_event AS (
  SELECT event_id, any_value(event_source) AS event_source, count(*) AS copies, min(loaded_ts) AS first_loaded,
         arg_min(event_ts, loaded_ts) AS event_ts, arg_min(consumer_uuid, loaded_ts) AS consumer_uuid
  FROM account_events GROUP BY event_id)
SELECT event_source, CAST(sum(copies) AS BIGINT) AS received, CAST(sum(copies - 1) AS BIGINT) AS duplicates,
       count(*) FILTER (WHERE first_loaded > event_ts + INTERVAL 1 DAY) AS late,
       count(*) FILTER (WHERE consumer_uuid NOT IN (SELECT consumer_uuid FROM consumers)) AS orphans,
       count(*) AS kept
FROM per_event GROUP BY event_source
"""
