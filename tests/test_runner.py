"""The command-line runner runs a report and commits stored reports under the output folder."""

from __future__ import annotations

import os
import tempfile

from ledgerwise.__main__ import main
from ledgerwise.sources.sinks import current_version


def test_runner_commits_a_stored_report(spark, sf0001):
    output = tempfile.mkdtemp(prefix="ledgerwise-runner-")
    rows_folder = os.path.join(tempfile.mkdtemp(prefix="ledgerwise-rows-"), "rows")
    previous = spark.conf.get("ledgerwise.output.dir")
    try:
        assert main(["write_off_monthly", sf0001, "--output", output, "--write", rows_folder, "--show", "0"]) == 0
    finally:
        spark.conf.set("ledgerwise.output.dir", previous)
    assert current_version(spark, os.path.join(output, "write_off_monthly")) is not None
    assert spark.read.parquet(rows_folder).count() == spark.read.parquet(
        current_version(spark, os.path.join(output, "write_off_monthly"))
    ).count()


def test_runner_passes_known_parameters_and_rejects_others():
    import pytest

    from ledgerwise.__main__ import job_params
    from ledgerwise.plans import ingest, month_end

    assert job_params(month_end.month_end_close, ["month=2024-07-01"]) == {"month": "2024-07-01"}
    assert job_params(ingest.ledger_ingest, ["slices=64"]) == {"slices": 64}
    with pytest.raises(SystemExit):
        job_params(month_end.month_end_close, ["as_of=2024-07-31"])
