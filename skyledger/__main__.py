"""Command line: run the end-to-end refresh, or any job over a folder of raw tables.

    python -m skyledger jobs
    python -m skyledger run delay_by_hour /data/flight_platform [--output out.parquet]
    python -m skyledger refresh --flights 'landing/vra_*.csv' --airports airports.csv \\
        --national national_airlines.csv --foreign foreign_airlines.csv \\
        --codes operation_codes.parquet --store /shared/flight_platform

Jobs that write use the session's ``spark.checkpoint.dir`` (set it to shared
storage with ``--conf spark.checkpoint.dir=...`` when submitting).
"""

from __future__ import annotations

import argparse
import glob
import inspect
import sys

from pyspark.sql import SparkSession

from skyledger.plans import (
    analysis_jobs,
    checks,
    governance_jobs,
    publish_jobs,
    quality_jobs,
    reports,
    risk_jobs,
)
from skyledger.plans.refresh import RawInputs, refresh_flight_platform
from skyledger.sources.versions import VersionedStore

MODULES = (reports, checks, quality_jobs, governance_jobs, analysis_jobs, publish_jobs, risk_jobs)


def folder_jobs() -> dict:
    """Every job taking (spark, folder), by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m skyledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of raw tables")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--output", help="write the result as Parquet here instead of showing it")
    refresh = sub.add_parser("refresh", help="load raw files and rebuild every table")
    for flag in ("flights", "airports", "national", "foreign", "codes", "store"):
        refresh.add_argument(f"--{flag}", required=True)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(folder_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = SparkSession.builder.appName("skyledger").getOrCreate()
    if args.command == "run":
        result = folder_jobs()[args.job](spark, args.folder)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(50, truncate=False)
        return 0

    flights = sorted(glob.glob(args.flights)) or [args.flights]
    inputs = RawInputs(flights, args.airports, args.national, args.foreign, spark.read.parquet(args.codes))
    out = refresh_flight_platform(spark, inputs, VersionedStore(spark, args.store))
    for name, rows in sorted(out.rows.items()):
        print(f"{name}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
