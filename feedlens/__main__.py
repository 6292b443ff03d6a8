"""Command-line entry point, for ``spark-submit`` or ``python -m feedlens``.

    python -m feedlens run --tables <root> --warehouse <folder> [--start 2026-07-09] [--days 1] [--thresholds limits.json]
    python -m feedlens night --tables <root> --warehouse <folder>
    python -m feedlens reingest --tables <root> --warehouse <folder>
    python -m feedlens publish --tables <root> --warehouse <folder>
    python -m feedlens audit --tables <root> --output <folder>

``run`` takes yesterday's batches unless told otherwise, and clocks are the
current time (UTC). A thresholds file holds JSON such as
``{"severity": {"warning": {...}, "critical": {...}}, "global": {"failed_jobs_count_max": 0}}``.

Each command prints a one-line JSON summary. The session comes from the
cluster's own configuration; ``spark.checkpoint.dir`` must name shared
storage there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from feedlens.operators.incidents import Thresholds
from feedlens.plans import audits, monitor
from feedlens.plans.storage import Warehouse
from feedlens.sources.tables import FeedTables


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _moment(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _thresholds(path: str) -> Thresholds:
    with open(path) as file:
        return Thresholds.from_mapping(json.load(file))


def build_parser() -> argparse.ArgumentParser:
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    yesterday = now.date() - dt.timedelta(days=1)
    parser = argparse.ArgumentParser(prog="feedlens", description="Feed quality monitoring on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="validate, store and measure batches; raise and merge incidents")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--warehouse", required=True, help="folder of the stored tables")
    run.add_argument("--start", type=_date, default=yesterday, help="first batch date (YYYY-MM-DD)")
    run.add_argument("--days", type=int, default=1, help="number of batch dates")
    run.add_argument("--as-of", type=_moment, default=now, help="clock of this run")
    run.add_argument("--thresholds", type=_thresholds, help="JSON file with the limits of the metrics")
    reingest = sub.add_parser("reingest", help="apply JSON-line redeliveries to the stored batches")
    reingest.add_argument("--tables", required=True)
    reingest.add_argument("--warehouse", required=True)
    reingest.add_argument("--as-of", type=_moment, default=now)
    sub.add_parser("night", parents=[run], add_help=False, help="merge the registry, run, reingest and publish")
    publish = sub.add_parser("publish", help="write the three marts as tables")
    publish.add_argument("--tables", required=True)
    publish.add_argument("--warehouse", required=True)
    publish.add_argument("--as-of", type=_moment, default=now)
    audit = sub.add_parser("audit", help="run every schema check and write the findings")
    audit.add_argument("--tables", required=True)
    audit.add_argument("--output", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"feedlens-{args.command}").getOrCreate()
    if args.command == "run":
        options = {"start_date": args.start, "days": args.days, "as_of": args.as_of, "thresholds": args.thresholds}
        result = monitor.run_monitor(spark, args.tables, args.warehouse, **options)
        summary = result.stats.first().asDict()
    elif args.command == "night":
        options = {"start_date": args.start, "days": args.days, "as_of": args.as_of, "thresholds": args.thresholds}
        status = monitor.nightly_cycle(spark, args.tables, args.warehouse, **options)
        summary = {row["status"]: row["count"] for row in status.groupBy("status").count().collect()}
    elif args.command == "reingest":
        report = monitor.apply_redeliveries(FeedTables(spark, args.tables), Warehouse(spark, args.warehouse), as_of=args.as_of)
        counts = report.groupBy("accepted").count().collect()
        summary = {("accepted" if row["accepted"] else "rejected"): row["count"] for row in counts}
    elif args.command == "publish":
        status = monitor.publish_marts(spark, args.tables, args.warehouse, as_of=args.as_of)
        counts = status.groupBy("status").count().collect()
        summary = {row["status"]: row["count"] for row in counts}
    else:
        found = audits.constraint_audit(spark, args.tables, args.output).collect()
        summary = {row["check_name"]: row["violations"] for row in found}
    summary = {"command": args.command, **summary}
    print(json.dumps(summary, default=str))
    return summary


if __name__ == "__main__":
    main(sys.argv[1:])
