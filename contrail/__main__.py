"""Command line: list the jobs, or run one over a folder of tables and print its rows.

    python -m contrail list
    python -m contrail run monthly_airline_delays --tables /data/star --format csv --show 20
    python -m contrail run on_time_text_reports --tables /data/on-time --format text --set report_root=/data/reports
    python -m contrail run dashboard_for_selection --tables /data/star --set origin=JFK --set month=7
    python -m contrail run city_cancellations --tables /data/restored --format versions
"""

from __future__ import annotations

import argparse
import inspect

from contrail import jobs


def available_jobs() -> dict:
    """Every job of contrail.jobs by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and print its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet, <table>.csv, raw on-time text files or what another job committed")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "text", "versions"])
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job, such as an output folder")
    run.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from pyspark.sql import SparkSession

    from contrail.sources.sinks import preview

    builder = SparkSession.builder.appName(f"contrail-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    options = dict(pair.split("=", 1) for pair in args.set)
    preview(found[args.job](spark, args.tables, args.format, **options), args.show)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
