"""Ordered reports: distributed positions, tie-breaking, priority order and display rounding."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from feedlens.functions.ranking import with_position
from feedlens.operators import analysis
from feedlens.plans import monitor, reports
from feedlens.plans.common import id_ranges, records_of

from tables import write_root


def test_positions_follow_a_total_order_across_partitions(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50), rng.choice(["a", "b", None])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, score int, tag string").repartition(7)
    order = [F.col("score").desc(), F.col("tag"), F.col("id")]
    got = [(r.position, r.id) for r in with_position(df, order).collect()]
    key = lambda r: (-r[1], (r[2] is not None, r[2] or ""), r[0])
    want = [(i + 1, r[0]) for i, r in enumerate(sorted(rows, key=key))]
    assert sorted(got) == want


def _summary(spark, n):
    opened = dt.datetime(2026, 6, 1, 8)
    rows = [
        (f"id{i:04d}", dt.date(2026, 5, 1 + i % 28), f"src{i % 7}", "d", "t", f"m{i % 5}", 1.0, 0.5,
         "critical" if i % 3 else "warning", ["open", "acknowledged", "resolved"][i % 3], "x", "y", opened, None)
        for i in range(n)
    ]
    schema = (
        "incident_id string, batch_date date, source_name string, domain string, owner_team string, metric_name string, "
        "metric_value double, threshold_value double, severity string, status string, title string, details string, "
        "opened_at timestamp, resolved_at timestamp"
    )
    return spark.createDataFrame(rows, schema).repartition(5)


def test_recent_incidents_cut_is_stable_under_ties(spark):
    summary = _summary(spark, 201)
    first = [r.incident_id for r in analysis.recent_incidents(summary, 200).orderBy("position").collect()]
    again = [r.incident_id for r in analysis.recent_incidents(summary.repartition(3), 200).orderBy("position").collect()]
    assert first == again and len(first) == 200
    only_open = analysis.recent_incidents(summary, 200, "open").collect()
    assert {r.status for r in only_open} == {"open"}
    assert max(r.position for r in only_open) <= 200


def test_open_queue_puts_critical_first(spark):
    rows = analysis.open_incident_queue(_summary(spark, 60)).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    severities = [r.severity for r in rows]
    assert severities == sorted(severities)
    assert all(r.status in ("open", "acknowledged") for r in rows)


def test_triage_priority_and_display(spark):
    status = spark.createDataFrame(
        [
            (1, "a", "d", "t", None, "healthy", 0.12345, 1.0, 0.0005, 0.0015, -0.0025, False, 0, 0),
            (2, "b", "d", "t", None, "no_data", None, None, None, None, None, None, None, 0),
            (3, "c", "d", "t", None, "critical", 0.5, 1.0, 0.0, 0.0, 0.0, False, 1, 2),
            (4, "d", "d", "t", None, "warning", 0.5, 1.0, 0.0, 0.0, 0.0, True, 0, 5),
            (5, "e", "d", "t", None, "critical", 0.5, 1.0, 0.0, 0.0, 0.0, False, 1, 7),
            (6, "f", "d", "t", None, "paused", 0.5, 1.0, 0.0, 0.0, 0.0, False, 0, 9),
        ],
        "source_id long, source_name string, domain string, owner_team string, last_batch_date date, status string, "
        "completeness_rate double, freshness_lag_minutes double, duplicate_rate double, null_rate double, "
        "record_count_delta double, schema_drift_flag boolean, failed_jobs_count int, open_incidents long",
    )
    by_code = [r.source_name for r in analysis.triage_queue(status).orderBy("position").collect()]
    assert by_code == ["e", "c", "a", "b", "f", "d"]
    by_priority = [r.source_name for r in analysis.triage_queue(status, by_priority=True).orderBy("position").collect()]
    assert by_priority == ["e", "c", "d", "b", "a", "f"]
    shown = {r.source_name: r for r in analysis.status_display(status).collect()}
    assert shown["a"].status == "Healthy" and shown["b"].status == "No data" and shown["f"].status == "paused"
    assert shown["a"].completeness_rate == round(0.12345, 3)
    assert (shown["a"].duplicate_rate, shown["a"].null_rate, shown["a"].record_count_delta) == (0.0, 0.002, -0.002)
    assert shown["b"].completeness_rate is None
    kpis = analysis.status_kpis(status).first()
    assert (kpis.sources, kpis.critical_sources, kpis.warning_sources, kpis.open_incidents) == (6, 2, 1, 23)


def test_window_queries_on_tables(spark, sf001):
    recent = reports.recent_quality(spark, sf001, as_of_date="2026-06-30", days=7).orderBy("position").collect()
    assert all(r.metric_date >= dt.date(2026, 6, 23) for r in recent)
    assert [(r.metric_date, r.source_name) for r in recent] == sorted((r.metric_date, r.source_name) for r in recent)
    history = reports.source_history(spark, sf001).orderBy("position").collect()
    assert len(history) <= 14 and len({r.source_name for r in history}) == 1
    assert [r.metric_date for r in history] == sorted((r.metric_date for r in history), reverse=True)
    names = [r.source_name for r in reports.reporting_sources(spark, sf001).orderBy("position").collect()]
    assert names == sorted(names)


def test_ad_hoc_sql_binds_named_parameters(spark, sf001):
    got = reports.sql_query(
        spark, sf001,
        "SELECT source_name, status FROM mart_source_status WHERE status = :status ORDER BY source_name",
        {"status": "critical"},
    ).collect()
    want = sorted(
        r.source_name for r in reports.mart_source_status(spark, sf001).collect() if r.status == "critical"
    )
    assert [r.source_name for r in got] == want
    default = reports.sql_query(spark, sf001).collect()
    unresolved = [
        r for r in reports.mart_incident_summary(spark, sf001).collect()
        if r.status in ("open", "acknowledged") and r.severity == "critical"
    ]
    assert sum(r.unresolved for r in default) == len(unresolved)
    counts = reports.sql_query(spark, sf001, "SELECT count(*) AS n FROM batch_records WHERE batch_date >= :day",
                               {"day": dt.date(2026, 5, 1)}).first()
    assert counts.n == spark.read.parquet(f"{sf001}/batch_records.parquet").where("batch_date >= '2026-05-01'").count()


@pytest.fixture()
def small_root(scratch):
    """Source alpha has a batch before the default window, one in it and one after its last day; beta only an old one."""
    at = dt.datetime(2026, 5, 1, 10)
    days = [(1, 1, dt.date(2026, 5, 1)), (2, 1, dt.date(2026, 5, 20)), (3, 2, dt.date(2026, 5, 2)), (4, 1, dt.date(2026, 7, 11))]
    return write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "alpha", 2, True), (2, "beta", 1, False)],
        manifests=[(*key, dt.datetime(2026, 7, 12), "success", "parquet") for key in days],
        records=[
            (1, 1, days[0][2], "a", at, "{}"),
            (1, 1, days[0][2], None, at, "{}"),
            (2, 1, days[1][2], "a", at, "{}"),
            (2, 1, days[1][2], "a", at, "{}"),
            (3, 2, days[2][2], "b", at, "{}"),
            (4, 1, days[3][2], None, None, "{}"),
        ],
    )


def test_latest_snapshot_takes_the_newest_row_of_the_window(spark, small_root):
    (row,) = reports.latest_snapshot(spark, small_root).collect()
    assert (row.source_name, row.metric_date, row.total_records) == ("alpha", dt.date(2026, 7, 11), 1)
    assert (row.completeness_rate, row.null_rate, row.duplicate_rate, row.record_count_delta) == (0.3333, 0.4, 0.0, -0.5)
    assert (row.freshness_lag_minutes, row.schema_drift_flag, row.failed_jobs_count) == (99999.0, False, 0)
    wide = reports.latest_snapshot(spark, small_root, as_of_date=dt.date(2026, 5, 2), days=0).collect()
    assert {r.source_name: r.metric_date.isoformat() for r in wide} == {"alpha": "2026-07-11", "beta": "2026-05-02"}


def test_metric_trend_of_one_source(spark, small_root):
    def values(**options):
        rows = reports.metric_trend(spark, small_root, **options).collect()
        return sorted((r.metric_date.isoformat(), r.value) for r in rows)

    assert values() == [("2026-05-20", 1.0), ("2026-07-11", 0.3333)]
    assert values(metric="duplicate_rate") == [("2026-05-20", 0.5), ("2026-07-11", 0.0)]
    assert values(metric="failed_jobs_count", source_name="beta", days=90) == [("2026-05-02", 0.0)]
    assert values(source_name="Beta", days=90) == []
    with pytest.raises(ValueError, match="metric"):
        values(metric="total_records")


def test_metric_series_has_every_batch_at_midnight(spark, small_root):
    rows = reports.metric_series(spark, small_root).collect()
    assert sorted((r.time, r.metric, r.value) for r in rows) == [
        (dt.datetime(2026, 5, 1), "alpha", 0.8333),
        (dt.datetime(2026, 5, 2), "beta", 1.0),
        (dt.datetime(2026, 5, 20), "alpha", 1.0),
        (dt.datetime(2026, 7, 11), "alpha", 0.3333),
    ]
    assert {r.value for r in reports.metric_series(spark, small_root, "duplicate_rate").collect()} == {0.0, 0.5}


def test_stored_records_and_batches_can_be_queried(spark, small_root, scratch):
    warehouse = os.path.join(scratch, "wh")
    monitor.run_monitor(spark, small_root, warehouse, start_date=dt.date(2026, 5, 1), days=90)
    query = "SELECT b.row_count, count(r.batch_id) AS n FROM batches b LEFT JOIN records r USING (batch_id) GROUP BY ALL ORDER BY n"
    assert [tuple(r) for r in reports.sql_query(spark, small_root, query, warehouse=warehouse).collect()] == [(1, 1), (2, 4)]
    audit = reports.batch_audit(spark, small_root, warehouse).orderBy("position").collect()
    assert [(r.batch_date.isoformat(), r.row_count, r.job_status) for r in audit] == [
        ("2026-07-11", 1, "success"), ("2026-05-20", 2, "success"), ("2026-05-01", 2, "success")
    ]


def test_record_scans_skip_ids_between_the_chosen_ones(spark, small_root):
    chosen = spark.createDataFrame([(i,) for i in (1, 2, 500, 501, 10_000)], "batch_id long")
    assert id_ranges(chosen) == [(1, 2), (500, 501), (10_000, 10_000)]
    assert id_ranges(chosen.where("batch_id < 3")) == [(1, 2)] and id_ranges(chosen.limit(0)) == []
    records = spark.read.parquet(f"{small_root}/batch_records.parquet")
    found = records_of(records, chosen)
    assert "PushedFilters: [Or(" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.batch_id for r in found.collect()) == [1, 1, 2, 2]
    assert records_of(records, chosen.limit(0)).count() == 0
