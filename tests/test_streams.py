"""Streams resume from their checkpoint: stopping half-way neither loses nor double-counts rows."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from ledgerwise.sources.sinks import commit_table, committed_versions
from ledgerwise.streaming import feeds
from ledgerwise.streaming.upserts import merge_changes, stream_root
from tests.oracle import assert_same_rows

CASES = [
    ("instalment_events", "loaded_ts", feeds.ledger_order_totals_stream, feeds.LEDGER_ORDER_TOTALS_STREAM_SQL),
    ("dispute_events", "row_id", feeds.dispute_intake_stream, feeds.DISPUTE_INTAKE_STREAM_SQL),
    ("dispute_events", "action_ts", feeds.missed_dispute_notices, feeds.MISSED_DISPUTE_NOTICES_SQL),
    ("account_events", "loaded_ts", feeds.card_decline_stream, feeds.CARD_DECLINE_STREAM_SQL),
]


def split_feed(source_dir: str, name: str, order: str, parts: int) -> list[tuple[str, object]]:
    """The table's rows in arrival order, cut into ``parts`` Parquet tables."""
    table = pq.read_table(os.path.join(source_dir, f"{name}.parquet")).sort_by(order)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


@pytest.mark.parametrize("name,order,stream,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_stream_resumes_without_loss_or_double_count(spark, sf001, name, order, stream, sql):
    feed_dir = tempfile.mkdtemp(prefix="ledgerwise-feed-")
    folder = os.path.join(feed_dir, f"{name}.parquet")
    os.makedirs(folder)
    pieces = split_feed(sf001, name, order, 4)
    for i, piece in enumerate(pieces[:2]):
        pq.write_table(piece, os.path.join(folder, f"part-{i}.parquet"))
    partial = stream(spark, feed_dir, max_files_per_trigger=1)
    assert partial.count() > 0
    late = time.time() - 10 * 24 * 3600
    for i, piece in enumerate(pieces[2:], start=2):
        pq.write_table(piece, path := os.path.join(folder, f"part-{i}.parquet"))
        if i == 3:  # a file that is ten days older than those already read counts too
            os.utime(path, (late, late))
    resumed = stream(spark, feed_dir, max_files_per_trigger=1)
    assert_same_rows(resumed, sf001, sql)
    # A run with nothing new leaves the result unchanged.
    assert_same_rows(stream(spark, feed_dir), sf001, sql)


@pytest.mark.parametrize("name,order,stream,sql", CASES, ids=[c[2].__name__ for c in CASES])
def test_stream_over_odd_rows_equals_batch(spark, odd_dir, name, order, stream, sql):
    assert_same_rows(stream(spark, odd_dir), odd_dir, sql)


def test_small_batch_writes_only_its_changes_and_a_replay_changes_nothing(spark, sf0001):
    name = "instalment_events"
    feed_dir = tempfile.mkdtemp(prefix="ledgerwise-feed-")
    folder = os.path.join(feed_dir, f"{name}.parquet")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(sf0001, f"{name}.parquet"))
    pq.write_table(table.slice(3), os.path.join(folder, "part-0.parquet"))
    feeds.ledger_order_totals_stream(spark, feed_dir)
    pq.write_table(table.slice(0, 3), os.path.join(folder, "part-1.parquet"))
    totals = feeds.ledger_order_totals_stream(spark, feed_dir)

    root = stream_root(spark, "ledger_order_totals", feed_dir)
    latest = spark.read.parquet(next(committed_versions(spark, f"{root}/changes")))
    assert latest.count() <= 3 < totals.count()
    before = sorted(map(str, totals.collect()))
    commit_table(latest, f"{root}/changes")  # as after a failure between the write and its checkpoint
    merged = spark.read.parquet(merge_changes(spark, root, ["order_id"]))
    assert sorted(map(str, feeds._finish_ledger_totals(merged).collect())) == before
