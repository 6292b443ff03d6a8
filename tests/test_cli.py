"""The command-line entry point drives the same jobs and prints a summary."""

import datetime as dt
import json
import os

from feedlens.__main__ import build_parser, main
from feedlens.operators.incidents import DEFAULT_WARNING


def test_run_publish_and_audit(spark, sf001, scratch):
    warehouse = os.path.join(scratch, "wh")
    ran = main(["run", "--tables", sf001, "--warehouse", warehouse, "--start", "2026-05-01", "--days", "60"], spark)
    assert ran["command"] == "run" and ran["jobs"] == ran["metrics"] > 0
    again = main(["run", "--tables", sf001, "--warehouse", warehouse, "--start", "2026-05-01", "--days", "60"], spark)
    assert again == ran
    published = main(["publish", "--tables", sf001, "--warehouse", warehouse], spark)
    assert sum(v for k, v in published.items() if k != "command") > 0
    audited = main(["audit", "--tables", sf001, "--output", os.path.join(scratch, "audit")], spark)
    assert set(audited) == {"command", "row_constraints", "unique_keys", "foreign_keys", "record_lines"}


def test_reingest_reports_accepted_and_rejected(spark, sf001, scratch):
    warehouse = os.path.join(scratch, "wh")
    main(["run", "--tables", sf001, "--warehouse", warehouse, "--start", "2026-05-01", "--days", "60"], spark)
    summary = main(["reingest", "--tables", sf001, "--warehouse", warehouse], spark)
    assert summary["command"] == "reingest"
    assert summary.get("accepted", 0) + summary.get("rejected", 0) > 0


def test_defaults_are_yesterday_and_now(scratch):
    limits = os.path.join(scratch, "limits.json")
    with open(limits, "w") as file:
        json.dump({"severity": {"warning": DEFAULT_WARNING, "critical": DEFAULT_WARNING}}, file)
    args = build_parser().parse_args(["run", "--tables", "a", "--warehouse", "b", "--thresholds", limits])
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    assert abs(now - args.as_of) < dt.timedelta(minutes=1)
    assert args.start == args.as_of.date() - dt.timedelta(days=1) and args.days == 1
    assert args.thresholds.critical == DEFAULT_WARNING
