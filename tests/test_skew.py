"""Reports stay exact when one order holds a third of the ledger."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerwise.plans import losses, orders
from ledgerwise.sources.schemas import SCHEMAS
from tests.oracle import assert_same_rows


def _hot_copy(source_dir: str, order_id: int) -> str:
    """Copy of the tables where ``order_id``'s ledger rows are repeated to a third of the ledger."""
    folder = tempfile.mkdtemp(prefix="ledgerwise-skew-")
    for name in SCHEMAS:
        if name != "instalment_events":
            shutil.copyfile(os.path.join(source_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    ledger = pq.read_table(os.path.join(source_dir, "instalment_events.parquet"))
    hot = ledger.filter(pc.equal(ledger["order_id"], order_id))
    repeats = max(1, (ledger.num_rows // 2) // max(hot.num_rows, 1))
    skewed = pa.concat_tables([ledger] + [hot] * repeats)
    pq.write_table(skewed, os.path.join(folder, "instalment_events.parquet"))
    return folder


def _busiest_order(source_dir: str, payment_type: str, country: str, cohort: bool = False) -> int:
    import datetime as dt

    orders_t = pq.read_table(os.path.join(source_dir, "credit_orders.parquet")).to_pandas()
    ledger = pq.read_table(os.path.join(source_dir, "instalment_events.parquet"), columns=["order_id"]).to_pandas()
    keep = (orders_t.payment_type == payment_type) & (orders_t.country_code == country)
    if cohort:
        keep &= (orders_t.status == "Approved") & orders_t.source.notna()
        keep &= orders_t.order_date.between(dt.date(2020, 3, 16), dt.date(2022, 4, 30))
    eligible = orders_t[keep].order_id
    counts = ledger[ledger.order_id.isin(eligible)].order_id.value_counts()
    return int(counts.index[0])


@pytest.fixture(scope="module")
def hot_monthly_loan(sf0001):
    return _hot_copy(sf0001, _busiest_order(sf0001, "PCL", "US"))


@pytest.fixture(scope="module")
def hot_instalment_order(sf0001):
    return _hot_copy(sf0001, _busiest_order(sf0001, "PBI", "US", cohort=True))


@pytest.mark.parametrize(
    "job,sql",
    [
        (orders.instalment_sequence_job, orders.INSTALMENT_SEQUENCE_SQL),
        (orders.financed_principal_job, orders.FINANCED_PRINCIPAL_SQL),
        (losses.write_off_monthly_job, losses.WRITE_OFF_MONTHLY_SQL),
    ],
    ids=["instalment_sequence", "financed_principal", "write_off_monthly"],
)
def test_instalment_reports_under_skew(spark, hot_instalment_order, job, sql):
    assert_same_rows(job(spark, hot_instalment_order), hot_instalment_order, sql)
