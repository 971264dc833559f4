"""Command-line runner: ``python -m ledgerwise REPORT SOURCE_DIR [--output DIR] [--param NAME=VALUE] [--show N]``.

Runs one report over the input tables in SOURCE_DIR.  Reports that are stored
tables commit a new version under the output folder (``--output``, else the
session's ``ledgerwise.output.dir`` or warehouse folder); every report's rows
can be shown or written to ``--write`` as Parquet.  ``--param`` passes a
keyword to jobs that take it (for example ``month=2024-07-01`` for the
month-end close, ``slices=512`` for the ingest jobs); it is an error to pass
one the job does not take.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerwise.jobs import JOBS
from ledgerwise.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerwise", description=__doc__)
    parser.add_argument("report", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="folder for stored report tables")
    parser.add_argument("--write", help="also write the report rows as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit, e.g. local[8]")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE", help="keyword for the job")
    args = parser.parse_args(argv)
    job = JOBS[args.report]
    params = job_params(job, args.param)
    extra = {"ledgerwise.output.dir": args.output} if args.output else {}
    spark = build_session(master=args.master, extra_conf=extra)
    result = job(spark, args.source_dir, **params)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


def job_params(job, pairs: list[str]) -> dict[str, object]:
    """Parse NAME=VALUE pairs into keywords the job accepts (integers where they look like one)."""
    accepted = inspect.signature(job).parameters
    params: dict[str, object] = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in accepted or name in ("spark", "source_dir"):
            raise SystemExit(f"{job.__name__} takes no parameter {name!r}")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    return params


if __name__ == "__main__":
    sys.exit(main())
