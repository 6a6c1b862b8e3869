"""Command line: run a full refresh, or one report over a folder of tables.

    python -m silverbeam refresh --raw RAW --bronze BRONZE --silver SILVER --database DB
    python -m silverbeam report NAME --tables DIR [--out PATH] [--show N]
    python -m silverbeam list

On a cluster, submit a script that calls :func:`main` with ``spark-submit``;
the session then comes from the submission's settings.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def report_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report that reads a folder of tables, by name."""
    from silverbeam.plans import (
        basics,
        cohort_reports,
        dataset_checks,
        event_reports,
        forecasts,
        group_reports,
        landing,
        member_reports,
        models,
        network_reports,
        sketch_reports,
        topic_reports,
    )

    catalog = {}
    for module in (cohort_reports, event_reports, member_reports, topic_reports, network_reports,
                   sketch_reports, dataset_checks, forecasts, group_reports, landing, models,
                   basics):
        for attr in dir(module):
            if attr.endswith("_job"):
                catalog[attr[: -len("_job")]] = getattr(module, attr)
    return catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="silverbeam", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="rebuild bronze, silver and serving tables from raw files")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--bronze", required=True)
    refresh.add_argument("--silver", required=True)
    refresh.add_argument("--database", required=True)
    refresh.add_argument("--format", default="csv", choices=["csv", "json"])
    refresh.add_argument("--multiline", action="store_true", help="CSV records may span lines (standard quoting)")

    report = sub.add_parser("report", help="run one report over a folder of <table>.parquet files")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", help="store the result as a table at this path")
    report.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")

    sub.add_parser("list", help="list report names")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(report_catalog().items()):
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:40s} {summary}")
        return 0

    spark = SparkSession.builder.appName(f"silverbeam-{args.command}").getOrCreate()
    if args.command == "refresh":
        from silverbeam.plans.refresh import full_refresh

        options = {"multiLine": "true", "escape": '"'} if args.multiline else None
        full_refresh(spark, args.raw, args.bronze, args.silver, args.database, args.format, options).show()
        return 0

    catalog = report_catalog()
    if args.name not in catalog:
        print(f"unknown report {args.name!r}; see 'python -m silverbeam list'", file=sys.stderr)
        return 2
    result = catalog[args.name](spark, args.tables)
    if args.out:
        from silverbeam.sinks.tables import write_table

        write_table(result, args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
