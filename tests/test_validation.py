"""Raw-line coercion and validation, schema audits and signatures on small hand-built rows."""

import datetime as dt
import json
import os
from decimal import Decimal
from feedlens.plans import audits
from feedlens.plans.storage import Warehouse
from feedlens.session import prepare
from feedlens.sources.lines import coerce_lines, line_failures, parse_lines

from tables import write_root

DROPS = "batch_id long, line_no int, line string"


def _line(**fields):
    base = {
        "external_record_id": "r1",
        "event_ts": "2026-06-05T15:55:41.009356Z",
        "customer_id": " c 1 ",
        "amount": 72.98,
        "status": "new",
        "payload": {"ref": "x", "channel": "web"},
    }
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def _drops(spark):
    rows = [
        (1, 1, _line()),
        (1, 2, _line(amount="x", payload=None)),  # two row failures in one line
        (1, 3, _line(event_ts="2026-06-05 19:16:55", amount="103.005")),
        (1, 4, _line(event_ts="2026-06-05T13:19:53+00:00", amount="NaN")),
        (1, 5, _line(event_ts="yesterday", amount="12,50")),
        (1, 6, _line(event_ts="2026-06-05")),
        (1, 7, '{"external_record_id":"r7","amount":1'),  # cut short
        (1, 8, "   "),
        (1, 9, ""),
        (2, 1, _line(region_code="eu")),
        (2, 2, _line(region_code="us", payload=...)),
        (3, 1, "[1, 2]"),
    ]
    return spark.createDataFrame(rows, DROPS)


def test_failures_are_all_reported(spark):
    got = sorted(
        (r.batch_id, r.line_no or 0, r.column or "", r.check, r.value or "")
        for r in line_failures(parse_lines(_drops(spark))).collect()
    )
    assert got == sorted(
        [
            (1, 2, "amount", "uncastable", "x"),
            (1, 2, "payload", "null_payload", ""),
            (1, 5, "amount", "uncastable", "12,50"),
            (1, 5, "event_ts", "uncastable", "yesterday"),
            (1, 6, "event_ts", "uncastable", "2026-06-05"),
            (1, 7, "", "not_json", '{"external_record_id":"r7","amount":1'),
            (2, 0, "region_code", "extra_column", "region_code"),
            (2, 2, "payload", "null_payload", ""),
            (3, 1, "", "not_json", "[1, 2]"),
        ]
    )


def test_clean_lines_give_no_failures(spark):
    df = spark.createDataFrame([(1, 1, _line()), (1, 2, _line(amount=None, status=None))], DROPS)
    assert line_failures(parse_lines(df)).count() == 0


def test_coercion(spark):
    rows = {(r.batch_id, r.line_no): r for r in coerce_lines(parse_lines(_drops(spark))).collect()}
    assert (1, 7) not in rows and (1, 8) not in rows and (3, 1) not in rows
    first = rows[(1, 1)]
    assert first.customer_id == " c 1 "
    assert first.amount == Decimal("72.98")
    assert first.event_ts == dt.datetime(2026, 6, 5, 15, 55, 41, 9356)
    assert json.loads(first.payload) == {"ref": "x", "channel": "web"}
    assert rows[(1, 3)].amount == Decimal("103.01")
    assert rows[(1, 3)].event_ts == dt.datetime(2026, 6, 5, 19, 16, 55)
    assert rows[(1, 4)].amount is None and rows[(1, 4)].event_ts == dt.datetime(2026, 6, 5, 13, 19, 53)
    assert rows[(1, 5)].amount is None and rows[(1, 5)].event_ts is None
    assert rows[(1, 2)].payload is None and rows[(2, 2)].payload is None


def test_lines_hold_exactly_one_object_plain_numbers_and_utc(spark):
    good = _line()
    rejected = [
        (good + " junk", "not_json"),
        (good + good, "not_json"),
        (good + "] x", "not_json"),
        (good + "," + good, "not_json"),
        (good[:-1] + ",}", "not_json"),
        ("{'external_record_id':'a','payload':{}}", "not_json"),
        (good.replace("r1", "r\t1"), "not_json"),  # a raw tab inside a string
        *[(_line(amount=a), "uncastable") for a in ("12d", "1.5f", "0x1p3", "Infinity", 1e12)],
        (_line(event_ts="2026-06-05T15:55:41+05:30"), "uncastable"),
    ]
    accepted = [good.replace("{", '{"amount": "x", ', 1), good + "  ", " " + good, _line(amount="-1.5e2"), _line(amount="NaN"), _line(event_ts="2026-06-05T15:55:41Z")]
    lines = [(1, i, text) for i, text in enumerate([text for text, _ in rejected] + accepted)]
    prepare(spark)
    found = line_failures(parse_lines(spark.createDataFrame(lines, DROPS))).collect()
    assert sorted((r.line_no, r.check) for r in found) == [(i, check) for i, (_, check) in enumerate(rejected)]


def test_audit_stores_its_findings_and_keeps_earlier_ones(spark, scratch):
    day, received = dt.date(2026, 5, 1), dt.datetime(2026, 5, 2, 1)
    root = write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 0, True)],
        manifests=[(10, 1, day, received, "success", "parquet"), (11, 7, day, received, "success", "parquet")],
        records=[(10, 1, day, "a", received, "{}")],
        drops=[(20, 1, "not json")],
    )
    output = os.path.join(scratch, "findings")
    for _ in range(2):
        counts = {r.check_name: r.violations for r in audits.constraint_audit(spark, root, output).collect()}
        assert counts["row_constraints"] == 1 and counts["record_lines"] == 1 and counts["unique_keys"] == 0
    stored = Warehouse(spark, output)
    assert [(r.row_id, r.column, r.rule) for r in stored.read("row_constraints").collect()] == [("1", "expected_daily_records", "range")]
    assert 7 in {int(r.value) for r in stored.read("foreign_keys").collect()}
    assert len(os.listdir(os.path.join(output, "record_lines"))) == 2
