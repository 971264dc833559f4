"""Random small inputs: the custom operators agree with brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from ledgerwise.operators.expand import expand_copies

BASE = dt.datetime(2024, 1, 1)
# Instants on a coarse grid over three days, so points, span ends and midnights collide often.
instants = st.integers(min_value=0, max_value=3 * 24 * 4).map(lambda q: BASE + dt.timedelta(minutes=15 * q))
days = st.integers(min_value=0, max_value=20).map(lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n))

SETTINGS = settings(
    max_examples=20, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(counts=st.lists(st.integers(1, 30), min_size=1, max_size=6), chunk=st.integers(1, 7))
def test_expand_copies_equals_repetition(spark, counts, chunk):
    df = spark.createDataFrame(list(enumerate(counts)), "k long, n long")
    got = sorted(map(tuple, expand_copies(df, "n", "i", chunk_rows=chunk).collect()))
    assert got == sorted((k, i) for k, n in enumerate(counts) for i in range(1, n + 1))
