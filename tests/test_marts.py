"""Status rules of the source status mart on hand-built rows."""

import datetime as dt

from feedlens.operators.marts import mart_source_status


def test_status_rules(spark):
    d = dt.date
    sources = spark.createDataFrame(
        [
            (1, "clean", "d", "t", True),
            (2, "old_critical", "d", "t", True),
            (3, "only_warnings", "d", "t", True),
            (4, "drifted", "d", "t", True),
            (5, "silent", "d", "t", True),
            (6, "retired", "d", "t", False),
        ],
        "source_id long, source_name string, domain string, owner_team string, is_active boolean",
    )
    cols = (
        "source_id long, batch_date date, completeness_rate double, freshness_lag_minutes double, duplicate_rate double, "
        "null_rate double, record_count_delta double, schema_drift_flag boolean, failed_jobs_count int, "
        "total_records long, calculated_at timestamp"
    )
    at = dt.datetime(2026, 7, 10)
    metrics = spark.createDataFrame(
        [
            (1, d(2026, 5, 2), 1.0, 5.0, 0.0, 0.0, 0.0, False, 0, 10, at),
            (1, d(2026, 5, 1), 0.5, 5.0, 0.0, 0.0, 0.0, True, 0, 10, at),
            (2, d(2026, 5, 2), 1.0, 5.0, 0.0, 0.0, 0.0, False, 0, 10, at),
            (3, d(2026, 5, 2), 1.0, 5.0, 0.0, 0.0, 0.0, False, 0, 10, at),
            (4, d(2026, 5, 2), 1.0, 5.0, 0.0, 0.0, 0.0, True, 0, 10, at),
            (6, d(2026, 5, 2), 1.0, 5.0, 0.0, 0.0, 0.0, False, 0, 10, at),
        ],
        cols,
    )
    incidents = spark.createDataFrame(
        [
            (2, d(2026, 1, 1), "critical", "open"),
            (3, d(2026, 5, 2), "warning", "acknowledged"),
            (3, d(2026, 5, 1), "critical", "resolved"),
            (1, d(2026, 5, 1), "critical", "resolved"),
        ],
        "source_id long, batch_date date, severity string, status string",
    )
    got = {r.source_name: (r.status, r.open_incidents) for r in mart_source_status(sources, metrics, incidents).collect()}
    assert got == {
        "clean": ("healthy", 0),
        "old_critical": ("critical", 1),
        "only_warnings": ("warning", 1),
        "drifted": ("warning", 0),
        "silent": ("no_data", 0),
    }
