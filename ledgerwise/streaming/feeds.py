"""Continuously maintained reports over the ledger, dispute and card feeds.

Each report reads its feed as a file stream with the declared schema and
processes all files present, resuming from its checkpoint on the next run.  At
any point the stored result equals the batch computation over the rows read so
far, whatever order the files (and the late rows in them) arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.columns import utc_to_pacific
from ledgerwise.plans.declines import card_attempt_date
from ledgerwise.plans.disputes import intake_channel
from ledgerwise.sources.schemas import conform
from ledgerwise.sources.sinks import commit_table
from ledgerwise.sources.tables import read_stream
from ledgerwise.streaming.upserts import read_result, run_until_caught_up, stream_root, use_rocksdb_state

LEDGER_TOTALS_COLUMNS = (
    "order_id bigint, invoiced decimal(38,2), paid decimal(38,2), refunded decimal(38,2), "
    "written_off decimal(38,2), last_event_date date"
)
#: Days within which a case must be answered.
NOTICE_DAYS = 30
MISSED_NOTICE_COLUMNS = "case_id bigint, opened_ts timestamp_ntz, deadline_ts timestamp_ntz, answered_ts timestamp_ntz"
DISPUTE_COUNT_COLUMNS = "created_date date, channel string, opened_cases bigint"
CARD_DECLINE_COLUMNS = "attempt_date date, reason_code string, attempts bigint, amount decimal(28,2)"


def _conditional_sum(types: tuple[str, ...], value) -> F.Column:
    return F.sum(F.when(F.col("event_type").isin(*types), value))


def ledger_totals(events: DataFrame) -> DataFrame:
    """Running ledger totals per order (a batch or streaming aggregate)."""
    refunded = F.coalesce("refunded_before_payment", F.lit(0)) + F.coalesce("refunded_after_payment", F.lit(0))
    refund_row = F.col("event_type") == "REFUNDED"
    return events.groupBy("order_id").agg(
        _conditional_sum(("INVOICED", "OVERAGE", "LATE_FEE"), F.col("amount_invoiced")).alias("invoiced"),
        _conditional_sum(("PAYMENT", "LATE_FEE_PAYMENT"), F.col("amount_paid")).alias("paid"),
        F.sum(
            F.when(
                refund_row
                & (F.col("refunded_before_payment").isNotNull() | F.col("refunded_after_payment").isNotNull()),
                refunded,
            )
        ).alias("refunded"),
        _conditional_sum(("Write Off",), F.col("amount_written_off")).alias("written_off"),
        F.max("event_date").alias("last_event_date"),
    )


def _finish_ledger_totals(df: DataFrame) -> DataFrame:
    zero = F.lit(0)
    filled = df
    for c in ("invoiced", "paid", "refunded", "written_off"):
        filled = filled.withColumn(c, F.coalesce(c, zero))
    return conform(filled, LEDGER_TOTALS_COLUMNS)


def ledger_order_totals_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None):
    """Ledger totals per order, maintained from the instalment event feed."""
    use_rocksdb_state(spark)
    events = read_stream(spark, source_dir, "instalment_events", max_files_per_trigger)
    path = run_until_caught_up(spark, "ledger_order_totals", source_dir, ledger_totals(events), ["order_id"])
    empty = spark.createDataFrame([], LEDGER_TOTALS_COLUMNS)
    return _finish_ledger_totals(read_result(spark, path, empty))


def first_creates(events: DataFrame) -> DataFrame:
    """Earliest CREATE of each case as a struct ``first`` (time, then ticket id)."""
    return (
        events.filter(F.col("action") == "CREATE")
        .groupBy("case_id")
        .agg(F.min(F.struct("action_ts", "ticket_id")).alias("first"))
    )


def flatten_first(cases: DataFrame) -> DataFrame:
    return cases.select(
        "case_id", F.col("first.action_ts").alias("action_ts"), F.col("first.ticket_id").alias("ticket_id")
    )


def dispute_counts(cases: DataFrame) -> DataFrame:
    counts = (
        cases.select(
            F.to_date(utc_to_pacific(F.col("action_ts"))).alias("created_date"),
            intake_channel(F.col("ticket_id")).alias("channel"),
        )
        .groupBy("created_date", "channel")
        .agg(F.count(F.lit(1)).alias("opened_cases"))
    )
    return conform(counts, DISPUTE_COUNT_COLUMNS)


def dispute_intake_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None):
    """Newly opened dispute cases per Pacific day and channel, maintained from the dispute feed.

    The state store keeps each case's earliest CREATE.  Once the stream has caught up, the day
    counts follow from its table of cases (one row per opened case, far smaller than the feed).
    """
    use_rocksdb_state(spark)
    events = read_stream(spark, source_dir, "dispute_events", max_files_per_trigger)
    path = run_until_caught_up(spark, "dispute_intake", source_dir, first_creates(events), ["case_id"])
    if path is None:
        return spark.createDataFrame([], DISPUTE_COUNT_COLUMNS)
    counts = dispute_counts(flatten_first(spark.read.parquet(path)))
    return spark.read.parquet(commit_table(counts, f"{stream_root(spark, 'dispute_intake', source_dir)}/counts"))


def case_answers(events: DataFrame, part_region: str = "US") -> DataFrame:
    """Per case: when it opened, when the consumer was first asked or told something, and its latest row."""
    answer = (F.col("intent") == "PENDING_CONSUMER_RESPONSE") | (F.col("status") == "CLOSE")
    return events.filter(F.col("part_region") == part_region).groupBy("case_id").agg(
        F.min(F.when(F.col("action") == "CREATE", F.col("action_ts"))).alias("opened_ts"),
        F.min(F.when(answer, F.col("action_ts"))).alias("answered_ts"),
        F.max("action_ts").alias("seen_ts"),
    )


def missed_notices(cases: DataFrame, days: int = NOTICE_DAYS) -> DataFrame:
    """Cases whose deadline has passed by the feed's latest row and that had no answer by then."""
    due = cases.filter(F.col("opened_ts").isNotNull()).withColumn(
        "deadline_ts", F.timestamp_add("HOUR", F.lit(24 * days), F.col("opened_ts"))
    )
    now = cases.agg(F.max("seen_ts")).scalar()
    late = F.coalesce(F.col("answered_ts") > F.col("deadline_ts"), F.lit(True))
    return conform(due.filter((F.col("deadline_ts") <= now) & late), MISSED_NOTICE_COLUMNS)


def missed_dispute_notices(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None):
    """Dispute cases without notice or decision within 30 days, maintained from the dispute feed.

    The state store keeps three times per case, so a row counts however late it arrives: the list is made anew
    from the table of cases when the stream has caught up, and a case with a late-arriving answer leaves it.
    """
    use_rocksdb_state(spark)
    events = read_stream(spark, source_dir, "dispute_events", max_files_per_trigger)
    path = run_until_caught_up(spark, "missed_dispute_notices", source_dir, case_answers(events), ["case_id"])
    if path is None:
        return spark.createDataFrame([], MISSED_NOTICE_COLUMNS)
    missed = missed_notices(spark.read.parquet(path))
    return spark.read.parquet(commit_table(missed, f"{stream_root(spark, 'missed_dispute_notices', source_dir)}/missed"))


def declined_card_attempts(events: DataFrame) -> DataFrame:
    """Declined anywhere-card attempts (any date, reason, country and type)."""
    return events.filter(
        (F.col("event_type") == "CARD_TRANSACTION")
        & (F.col("card_type") == "ANYWHERE")
        & (F.col("txn_state") == "DECL")
        & (F.col("processing_status") != "PEND")
        & (F.col("amount") > 0)
    ).select("event_id", "event_epoch_ms", "reason_code", "amount")


def card_decline_counts(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(card_attempt_date(F.col("event_epoch_ms")).alias("attempt_date"), "reason_code").agg(
        F.count(F.lit(1)).alias("attempts"), F.sum("amount").alias("amount")
    )


def card_decline_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None):
    """Declined anywhere-card attempts per Pacific day and reason code, maintained from the card feed.

    Repeated event ids are dropped across the whole stream (the state store
    remembers every id seen), so each attempt counts once however late or often
    it arrives.
    """
    use_rocksdb_state(spark)
    events = read_stream(spark, source_dir, "account_events", max_files_per_trigger)
    attempts = declined_card_attempts(events).dropDuplicates(["event_id"])
    path = run_until_caught_up(
        spark, "card_declines", source_dir, card_decline_counts(attempts), ["attempt_date", "reason_code"]
    )
    return conform(read_result(spark, path, spark.createDataFrame([], CARD_DECLINE_COLUMNS)), CARD_DECLINE_COLUMNS)


LEDGER_ORDER_TOTALS_STREAM_SQL = """
SELECT order_id,
  CAST(coalesce(sum(CASE WHEN event_type IN ('INVOICED', 'OVERAGE', 'LATE_FEE') THEN amount_invoiced END), 0)
       AS DECIMAL(38,2)) AS invoiced,
  CAST(coalesce(sum(CASE WHEN event_type IN ('PAYMENT', 'LATE_FEE_PAYMENT') THEN amount_paid END), 0)
       AS DECIMAL(38,2)) AS paid,
  CAST(coalesce(sum(CASE WHEN event_type = 'REFUNDED'
                         THEN coalesce(refunded_before_payment, 0) + coalesce(refunded_after_payment, 0) END), 0)
       AS DECIMAL(38,2)) AS refunded,
  CAST(coalesce(sum(CASE WHEN event_type = 'Write Off' THEN amount_written_off END), 0) AS DECIMAL(38,2))
       AS written_off,
  max(event_date) AS last_event_date
FROM instalment_events GROUP BY order_id
"""

DISPUTE_INTAKE_STREAM_SQL = """
WITH first_create AS (
  SELECT case_id, arg_min(ticket_id, (action_ts, ticket_id)) AS ticket_id, min(action_ts) AS action_ts
  FROM dispute_events WHERE action = 'CREATE' GROUP BY case_id)
SELECT CAST(timezone('America/Los_Angeles', timezone('UTC', action_ts)) AS DATE) AS created_date,
       CASE WHEN ticket_id IS NULL THEN 'CUSTOMER SERVICE' ELSE 'SELF SERVICE VIA APP' END AS channel,
       count(*) AS opened_cases
FROM first_create GROUP BY 1, 2
"""

CARD_DECLINE_STREAM_SQL = """
WITH d AS (
  SELECT event_id, any_value(event_epoch_ms) AS event_epoch_ms, any_value(reason_code) AS reason_code,
         any_value(amount) AS amount
  FROM account_events
  WHERE event_type = 'CARD_TRANSACTION' AND card_type = 'ANYWHERE' AND txn_state = 'DECL'
    AND processing_status <> 'PEND' AND amount > 0
  GROUP BY event_id)
SELECT CAST(timezone('America/Los_Angeles', timezone('UTC', TIMESTAMP '1970-01-01 00:00:00'
            + to_milliseconds(event_epoch_ms))) AS DATE) AS attempt_date,
       reason_code, count(*) AS attempts, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM d GROUP BY 1, 2
"""

MISSED_DISPUTE_NOTICES_SQL = """
WITH own AS (SELECT * FROM dispute_events WHERE part_region = 'US'),
cases AS (
  SELECT case_id, min(action_ts) FILTER (WHERE action = 'CREATE') AS opened_ts,
         min(action_ts) FILTER (WHERE intent = 'PENDING_CONSUMER_RESPONSE' OR status = 'CLOSE') AS answered_ts
  FROM own GROUP BY case_id)
SELECT case_id, opened_ts, opened_ts + INTERVAL 720 HOUR AS deadline_ts, answered_ts FROM cases
WHERE opened_ts + INTERVAL 720 HOUR <= (SELECT max(action_ts) FROM own)
  AND (answered_ts IS NULL OR answered_ts > opened_ts + INTERVAL 720 HOUR)
"""
