"""Stored tables: incident merge states, batch replacement, re-runs, restarts and all-or-nothing validation."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from feedlens.plans import monitor, upkeep
from feedlens.plans.merges import merge_incidents, replace_by_key, reject_repeated_keys, upsert_sources
from feedlens.plans.storage import Warehouse
from feedlens.sources.tables import FeedTables

from tables import line, write_root

D = dt.date(2026, 5, 1)
D2 = dt.date(2026, 5, 2)
AS_OF = dt.datetime(2026, 7, 10)
INCIDENTS = (
    "incident_id string, source_id long, batch_date date, metric_name string, metric_value double, "
    "threshold_value double, severity string, status string, title string, details string, "
    "opened_at timestamp, resolved_at timestamp"
)
RAISED = (
    "source_id long, batch_date date, metric_name string, metric_value double, threshold_value double, "
    "severity string, status string, title string, details string"
)


def test_incident_merge_keeps_workflow(spark):
    opened, resolved = dt.datetime(2026, 5, 2, 9), dt.datetime(2026, 5, 3, 9)
    stored = spark.createDataFrame(
        [
            ("i1", 1, D, "null_rate", 0.05, 0.03, "warning", "open", "t", "d", opened, None),
            ("i2", 1, D, "duplicate_rate", 0.05, 0.02, "warning", "acknowledged", "t", "d", opened, None),
            ("i3", 1, D, "completeness_rate", 0.9, 0.95, "warning", "resolved", "t", "d", opened, resolved),
            ("i4", 1, D2, "null_rate", 0.05, 0.03, "warning", "open", "t", "d", opened, None),
            ("i5", 1, D2, "duplicate_rate", 0.05, 0.02, "warning", "acknowledged", "t", "d", opened, None),
            ("i6", 1, D2, "completeness_rate", 0.9, 0.95, "warning", "resolved", "t", "d", opened, resolved),
        ],
        INCIDENTS,
    )
    raised = spark.createDataFrame(
        [
            (1, D, "null_rate", 0.2, 0.15, "critical", "open", "T", "new"),
            (1, D, "duplicate_rate", 0.2, 0.1, "critical", "open", "T", "new"),
            (1, D, "completeness_rate", 0.5, 0.85, "critical", "open", "T", "new"),
            (2, D, "failed_jobs_count", 1.0, 0.0, "critical", "open", "T", "new"),
        ],
        RAISED,
    )
    got = {(r.source_id, r.batch_date, r.metric_name): r for r in merge_incidents(stored, raised, AS_OF).collect()}
    assert len(got) == 7
    assert (got[(1, D, "null_rate")].status, got[(1, D, "null_rate")].severity) == ("open", "critical")
    assert got[(1, D, "duplicate_rate")].status == "acknowledged"
    reopened = got[(1, D, "completeness_rate")]
    assert (reopened.status, reopened.resolved_at, reopened.opened_at, reopened.incident_id) == ("open", resolved, opened, "i3")
    assert reopened.metric_value == 0.5 and reopened.details == "new"
    for metric, status in (("null_rate", "open"), ("duplicate_rate", "acknowledged"), ("completeness_rate", "resolved")):
        kept = got[(1, D2, metric)]
        assert (kept.status, kept.metric_value, kept.details) == (status, 0.05 if metric != "completeness_rate" else 0.9, "d")
    new = got[(2, D, "failed_jobs_count")]
    assert (new.status, new.opened_at, new.resolved_at) == ("open", AS_OF, None)
    assert new.incident_id not in {"i1", "i2", "i3", "i4", "i5", "i6"}


def test_repeated_incoming_keys_are_rejected(spark):
    df = spark.createDataFrame([(1, D), (1, D), (2, D)], "source_id long, batch_date date")
    with pytest.raises(ValueError, match="repeated keys"):
        reject_repeated_keys(df, ["source_id", "batch_date"], "incoming metrics")
    merged = replace_by_key(df.dropDuplicates(), spark.createDataFrame([(2, D)], "source_id long, batch_date date"), ["source_id", "batch_date"])
    assert merged.count() == 2


def _tiny_root(scratch, drops, records_payload="{}"):
    at = lambda day, h: dt.datetime(2026, 5, day, h)
    return write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "alpha", 2, True), (2, "beta", 1, True), (3, "gamma", 1, False)],
        manifests=[
            (10, 1, D, at(2, 1), "success", "parquet"),
            (11, 2, D, at(2, 1), "success", "parquet"),
            (12, 1, D2, at(3, 1), "failed", "parquet"),
            (20, 1, D, at(4, 1), "success", "jsonl"),
            (21, 2, D, at(4, 1), "success", "jsonl"),
        ],
        records=[
            (10, 1, D, "a", at(1, 10), records_payload),
            (10, 1, D, "b", at(1, 11), "{}"),
            (11, 2, D, "x", at(1, 9), "{}"),
            (99, 1, D, "orphan", at(1, 9), "{}"),
        ],
        drops=drops,
    )


def test_empty_redelivery_removes_old_records_and_bad_one_changes_nothing(spark, scratch):
    # Delivery 20 replaces (1, D) with no lines at all; delivery 21 carries an unreadable amount.
    root = _tiny_root(scratch, drops=[(21, 1, line("y", amount="x"))])
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    t = FeedTables(spark, root)
    monitor.load_current_batches(spark, t, wh)
    assert sorted(r.external_record_id for r in wh.records().collect()) == ["a", "b", "x"]
    report = {r.batch_id: r for r in monitor.apply_redeliveries(t, wh).collect()}
    assert (report[20].accepted, report[20].total_records, report[20].invalid_lines) == (True, 0, 0)
    assert (report[21].accepted, report[21].total_records, report[21].invalid_lines) == (False, 0, 1)
    failures = [(r.batch_id, r.line_no, r.column, r.check) for r in wh.read("redelivery_failures").collect()]
    assert failures == [(21, 1, "amount", "uncastable")]
    batches = {(r.source_id, r.batch_date): (r.batch_id, r.row_count) for r in wh.read("batches").collect()}
    assert batches[(1, D)] == (20, 0) and batches[(2, D)] == (11, 1)
    assert sorted(r.external_record_id for r in wh.records().collect()) == ["x"]
    metrics = {(r.source_id, r.batch_date): r for r in wh.read("metrics").collect()}
    assert metrics[(1, D)].total_records == 0 and metrics[(1, D)].calculated_at == dt.datetime(2026, 7, 11)
    assert metrics[(2, D)].calculated_at == AS_OF


def test_failed_validation_writes_nothing(spark, scratch):
    root = _tiny_root(scratch, drops=[], records_payload=None)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(monitor.ValidationError, match="null_payload"):
        monitor.run_monitor(spark, root, wh)
    assert not any(wh.has(t) for t in ("jobs", "batches", "metrics", "incidents"))
    assert wh.all_record_rows().count() == 0


def test_run_checks_arguments(spark, scratch):
    root = _tiny_root(scratch, drops=[])
    with pytest.raises(ValueError, match="days"):
        monitor.run_monitor(spark, root, os.path.join(scratch, "wh"), days=0)


def _snapshot(wh):
    def rows(df, drop=()):
        return sorted((tuple(r) for r in df.drop(*drop).collect()), key=lambda row: tuple(map(str, row)))

    return {
        "jobs": rows(wh.read("jobs")),
        "batches": rows(wh.read("batches"), ["created_at"]),
        "metrics": rows(wh.read("metrics"), ["calculated_at"]),
        "incidents": rows(wh.read("incidents"), ["opened_at"]),
        "records": rows(wh.records()),
    }


def test_rerun_and_restart_converge(spark, sf001, scratch):
    clean = Warehouse(spark, os.path.join(scratch, "clean"))
    first = monitor.run_monitor(spark, sf001, clean)
    stats = first.stats.first()
    expected = _snapshot(clean)
    assert stats.jobs == stats.metrics == len(expected["metrics"])
    assert stats.records == len(expected["records"])
    monitor.run_monitor(spark, sf001, clean)
    assert _snapshot(clean) == expected

    # A run that stopped after storing records and jobs, then restarted.
    broken = Warehouse(spark, os.path.join(scratch, "broken"))
    t = FeedTables(spark, sf001)
    from feedlens.sources.deliveries import current_batches
    from feedlens.schemas import RECORD_INPUT_COLUMNS

    batches = current_batches(t.batch_manifests)
    broken.append_records(t.batch_records.join(batches.select("batch_id"), "batch_id", "left_semi").select(*RECORD_INPUT_COLUMNS))
    monitor.run_monitor(spark, sf001, broken)
    assert _snapshot(broken) == expected


def test_registry_upsert(spark):
    existing = spark.createDataFrame(
        [
            (1, "alpha", "api", "sales", "t1", 10, 60, True, dt.datetime(2025, 1, 1)),
            (5, "beta", "sftp", "ops", "t2", 20, 60, False, dt.datetime(2025, 1, 2)),
        ],
        "source_id long, source_name string, source_type string, domain string, owner_team string, "
        "expected_daily_records long, freshness_sla_minutes int, is_active boolean, created_at timestamp",
    )
    updates = spark.createDataFrame(
        [
            (1, "beta", "api", "ops", "t9", 30, 90, dt.datetime(2026, 7, 1)),
            (2, "beta", "api", "ops", "t8", 40, 90, dt.datetime(2026, 7, 2)),
            (3, "zeta", "jdbc", "hr", "t3", 5, 30, dt.datetime(2026, 7, 1)),
            (4, "Beta ", "jdbc", "hr", "t3", 5, 30, dt.datetime(2026, 7, 1)),
        ],
        "update_id long, source_name string, source_type string, domain string, owner_team string, "
        "expected_daily_records long, freshness_sla_minutes int, updated_at timestamp",
    )
    got = {r.source_name: r for r in upsert_sources(existing, updates, AS_OF).collect()}
    assert got["alpha"].expected_daily_records == 10
    beta = got["beta"]
    assert (beta.source_id, beta.owner_team, beta.expected_daily_records, beta.is_active) == (5, "t8", 40, True)
    assert beta.created_at == dt.datetime(2025, 1, 2)
    new_ids = {got["zeta"].source_id, got["Beta "].source_id}
    assert new_ids == {6, 7} and got["zeta"].created_at == AS_OF and got["zeta"].is_active


def test_two_ranges_equal_one_run(spark, sf001, scratch):
    whole = Warehouse(spark, os.path.join(scratch, "whole"))
    monitor.run_monitor(spark, sf001, whole, start_date=D, days=60)
    split = Warehouse(spark, os.path.join(scratch, "split"))
    monitor.run_monitor(spark, sf001, split, start_date=D, days=25)
    monitor.run_monitor(spark, sf001, split, start_date=D + dt.timedelta(days=25), days=35)
    assert _snapshot(split) == _snapshot(whole)


def test_records_belong_to_their_delivery_whatever_their_date(spark, scratch):
    at = lambda day, h: dt.datetime(2026, 5, day, h)
    root = write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "alpha", 2, True)],
        manifests=[(10, 1, D2, at(3, 1), "failed", "parquet")],
        records=[(10, 1, D, "early", at(1, 10), "{}"), (10, 1, D2, "b", at(2, 11), "{}")],
        drops=[],
    )
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    result = monitor.run_monitor(spark, root, wh, start_date=D2, days=1)
    assert [r.total_records for r in result.metrics.collect()] == [2]
    assert sorted(r.external_record_id for r in wh.records().collect()) == ["b", "early"]
    # What the run stored shows in the published marts.
    (status,) = monitor.publish_marts(spark, root, wh).collect()
    assert status.status == "critical" and status.open_incidents > 0


def test_a_write_that_stops_halfway_changes_nothing(spark, scratch):
    root = _tiny_root(scratch, drops=[])
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    monitor.run_monitor(spark, root, wh)
    expected = _snapshot(wh)
    for table in ("records", "jobs", "batches", "metrics", "incidents"):
        # One date of the next version is there, but its commit marker is not.
        lost = os.path.join(wh.root, table, "v=00000002", "batch_date=2026-05-01")
        os.makedirs(lost)
        with open(os.path.join(lost, "part-00000.parquet"), "w") as file:
            file.write("incomplete")
    assert _snapshot(wh) == expected
    monitor.run_monitor(spark, root, wh)
    assert _snapshot(wh) == expected


def test_same_batch_stored_again_without_records(spark, scratch):
    root = _tiny_root(scratch, drops=[])
    wh, t = Warehouse(spark, os.path.join(scratch, "wh")), FeedTables(spark, root)
    monitor.load_current_batches(spark, t, wh)
    batch = t.batch_manifests.where("batch_id = 10")
    monitor.store_batches(t, wh, batch, t.batch_records.limit(0))
    assert sorted(r.external_record_id for r in wh.records().collect()) == ["x"]


def test_all_failures_of_a_rejected_run_are_reported(spark, scratch):
    root = _tiny_root(scratch, drops=[], records_payload=None)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    with pytest.raises(monitor.ValidationError):
        monitor.run_monitor(spark, root, wh)
    assert [(r.batch_id, r.check) for r in wh.read("record_failures").collect()] == [(10, "null_payload")]


def test_a_table_is_read_from_few_folders_after_many_writes(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for i in range(35):
        assert wh.append("findings", spark.createDataFrame([(i % 3, i)], "key int, value int").coalesce(1)) > i
    rows = wh.appended("findings", "key int, value int")
    assert sorted(r.value for r in rows.collect()) == list(range(35))
    assert {r.key: r.value for r in wh.newest("findings", "key int, value int", "key").collect()} == {0: 33, 1: 34, 2: 32}
    folders = {f.rsplit("/", 2)[-2] for f in rows.inputFiles()}
    assert len(folders) == 8  # three merged ones and five of one write each
    assert len(wh.unused_folders()) == 30 and not folders & {f.rsplit("/", 1)[-1] for f in wh.unused_folders()}
    for number, value in [(r.v, r.value) for r in rows.collect()][::7]:
        assert [r.value for r in wh.of_write("findings", "key int, value int", number).collect()] == [value]


def test_the_newest_log_is_found_without_its_hint(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for i in range(3):
        wh.write("marts", spark.range(i))
    hint = os.path.join(wh.root, "_log", "marts", "recent")
    for text in ("1", "", "half a num"):
        wh._write_file(hint, text)
        assert wh.read("marts").count() == 2


def test_compaction_leaves_only_current_records(spark, scratch):
    root = _tiny_root(scratch, drops=[])
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    for _ in range(2):
        monitor.run_monitor(spark, root, wh)
    expected = _snapshot(wh)
    assert wh.all_record_rows().count() == 2 * len(expected["records"])
    wh.compact_records()
    assert _snapshot(wh) == expected and wh.all_record_rows().count() == len(expected["records"])
    unused = wh.unused_folders()
    assert {f.split("/")[-2] for f in unused} >= {"records", "metrics"}
    for path in unused:  # made by this test
        assert path.startswith(wh.root)
        shutil.rmtree(path)
    assert _snapshot(wh) == expected and wh.unused_folders() == []
    monitor.run_monitor(spark, root, wh)
    assert _snapshot(wh) == expected


def test_audit_finds_lost_records(spark, scratch):
    root = _tiny_root(scratch, drops=[(21, 1, line("y")), (21, 2, line("y"))])
    wh, t = Warehouse(spark, os.path.join(scratch, "wh")), FeedTables(spark, root)
    monitor.load_current_batches(spark, t, wh)
    monitor.apply_redeliveries(t, wh)

    def audit():
        rows = upkeep.warehouse_audit(spark, root, wh).collect()
        return {(r.source_name, r.batch_date): (r.row_count, r.inserted_records, r.stored_records, r.consistent) for r in rows}

    clean = {("alpha", D): (0, 0, 0, True), ("alpha", D2): (0, 0, 0, True), ("beta", D): (2, 2, 2, True)}
    assert audit() == clean
    wh.compact_records(expired=spark.createDataFrame([(21,)], "batch_id long"))
    assert audit() == clean | {("beta", D): (2, 2, 0, False)}


def test_retention_keeps_recent_and_investigated_records(spark, scratch):
    old = dt.datetime(2026, 5, 1)
    days = [dt.date(2026, 5, d) for d in (1, 2, 3, 20)]
    found = lambda i, day, status: (f"i{i}", 1, day, "null_rate", 0.5, 0.1, "critical", status, "t", "d", old, None)
    root = write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "alpha", 2, True)],
        manifests=[(i, 1, day, dt.datetime(2026, 6, 1), "success", "parquet") for i, day in enumerate(days)],
        records=[(i, 1, day, "same", old, "{}") for i, day in enumerate(days) for _ in range(2)],
        incidents=[found(0, days[0], "resolved"), found(1, days[1], "acknowledged"), found(2, days[2], "Open")],
    )
    rows = upkeep.apply_retention(spark, root, as_of_date=dt.date(2026, 7, 10), keep_days=60).orderBy("batch_date").collect()
    assert [(r.state, r.records_before, r.records_after) for r in rows] == [
        ("expired", 2, 0), ("investigated", 2, 2), ("expired", 2, 0), ("recent", 2, 2)
    ]
    # In a warehouse that keeps its own incidents, a second run removes nothing more.
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    monitor.run_monitor(spark, root, wh)
    first = upkeep.apply_retention(spark, root, wh).collect()
    again = upkeep.apply_retention(spark, root, wh).collect()
    assert sorted(r.records_after for r in first) == sorted(r.records_before for r in again) == sorted(r.records_after for r in again)


def test_each_change_of_an_incident_is_alerted_once(spark, scratch):
    root = _tiny_root(scratch, drops=[])
    wh, t = Warehouse(spark, os.path.join(scratch, "wh")), FeedTables(spark, root)
    monitor.run_monitor(spark, root, wh)
    opened = upkeep.queue_alerts(t, wh).collect()
    assert opened and {r.reason for r in opened} == {"opened"} and len(opened) == wh.read("incidents").count()
    assert upkeep.queue_alerts(t, wh).count() == 0

    def change(**values):
        wh.write_dates("incidents", wh.read("incidents").withColumns({k: F.lit(v) for k, v in values.items()}))
        return {r.reason for r in upkeep.queue_alerts(t, wh).collect()}

    assert change(status="resolved", severity="warning") == set()
    assert change(status="open") == {"reopened"}
    assert change(status="acknowledged", severity="critical") == {"escalated"}
    assert change(severity="warning") == set()
    assert wh.appended("alerts", upkeep.ALERTS).where("reason = 'opened'").count() == len(opened)
