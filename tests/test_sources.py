"""Inputs are checked file by file, and every run reads them anew."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerwise.plans import loan_master
from ledgerwise.sources.tables import SchemaMismatch, read_table


def test_one_file_without_a_declared_column_is_named(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerwise-files-"), "payments.parquet")
    os.makedirs(folder)
    payments = pq.read_table(os.path.join(sf0001, "payments.parquet"))
    pq.write_table(payments, os.path.join(folder, "part-0.parquet"))
    pq.write_table(payments, os.path.join(folder, "part-1.parquet"))
    assert read_table(spark, os.path.dirname(folder), "payments").count() == 2 * payments.num_rows
    pq.write_table(payments.drop_columns(["source"]), os.path.join(folder, "part-2.parquet"))
    with pytest.raises(SchemaMismatch, match="part-2.*missing column source"):
        read_table(spark, os.path.dirname(folder), "payments")


def test_a_bad_file_that_arrives_in_a_sub_folder_is_noticed(spark, sf0001):
    folder = os.path.join(tempfile.mkdtemp(prefix="ledgerwise-parts-"), "payments.parquet")
    payments = pq.read_table(os.path.join(sf0001, "payments.parquet"))
    os.makedirs(os.path.join(folder, "part_region=US"))
    os.makedirs(os.path.join(folder, "part_region=AU"))
    own = payments.drop_columns(["part_region"])
    pq.write_table(own, os.path.join(folder, "part_region=US", "part-0.parquet"))
    pq.write_table(own, os.path.join(folder, "part_region=AU", "part-0.parquet"))
    read = read_table(spark, os.path.dirname(folder), "payments")
    assert read.where("part_region = 'AU'").count() == payments.num_rows
    pq.write_table(own.drop_columns(["source"]), os.path.join(folder, "part_region=US", "part-1.parquet"))
    with pytest.raises(SchemaMismatch, match="part-1.*missing column source"):
        read_table(spark, os.path.dirname(folder), "payments")


@pytest.fixture
def own_tables(sf001):
    folder = tempfile.mkdtemp(prefix="ledgerwise-own-")
    for file in os.listdir(sf001):
        shutil.copyfile(os.path.join(sf001, file), os.path.join(folder, file))
    return folder


def test_refund_reports_follow_a_changed_input(spark, own_tables):
    assert loan_master.loan_total_refunds_job(spark, own_tables).count() > 0
    path = os.path.join(own_tables, "loan_events.parquet")
    loans = pq.read_table(path)
    pq.write_table(loans.filter(pc.not_equal(pc.fill_null(loans["state"], ""), "GA")), path)
    assert loan_master.loan_total_refunds_job(spark, own_tables).count() == 0
