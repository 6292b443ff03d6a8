"""Incident rules: tiers, boundaries, text, threshold checks, and a brute-force comparison on the tables."""

import datetime as dt

import pytest

from feedlens.operators.incidents import (
    DEFAULT_CRITICAL,
    DEFAULT_WARNING,
    Thresholds,
    breach_streaks,
    build_incidents,
    classify_thresholds,
)
from feedlens.plans import quality, reports

D = dt.date(2026, 1, 1)
METRICS = (
    "source_id long, batch_date date, completeness_rate double, freshness_lag_minutes double, duplicate_rate double, "
    "null_rate double, record_count_delta double, schema_drift_flag boolean, failed_jobs_count int, "
    "total_records long, calculated_at timestamp"
)
SOURCES = "source_id long, source_name string"


def _incidents(spark, rows, thresholds=None):
    m = spark.createDataFrame(rows, METRICS)
    s = spark.createDataFrame([(1, "payments_gateway_sftp")], SOURCES)
    return {(r.batch_date, r.metric_name): r for r in build_incidents(m, s, thresholds).collect()}


def _row(d=D, comp=1.0, lag=10.0, dup=0.0, null=0.0, delta=0.0, drift=False, failed=0):
    return (1, d, comp, lag, dup, null, delta, drift, failed, 100, dt.datetime(2026, 7, 10))


def test_everything_breached(spark):
    got = _incidents(spark, [_row(comp=0.80, lag=900.0, dup=0.12, null=0.20, delta=-0.75, drift=True, failed=1)])
    assert {m for _, m in got} == {
        "completeness_rate", "freshness_lag_minutes", "duplicate_rate", "null_rate",
        "record_count_delta", "schema_drift_flag", "failed_jobs_count",
    }
    severities = sorted(r.severity for r in got.values())
    assert severities == ["critical"] * 6 + ["warning"]
    delta = got[(D, "record_count_delta")]
    assert delta.title == "CRITICAL: payments_gateway_sftp breached record_count_delta"
    assert delta.details == (
        "Source payments_gateway_sftp breached record_count_delta on 2026-01-01. "
        "Observed value: -0.7500; threshold: 0.7."
    )
    assert delta.metric_value == -0.75 and delta.threshold_value == 0.7 and delta.status == "open"
    lag = got[(D, "freshness_lag_minutes")]
    assert lag.details.endswith("Observed value: 900.0000; threshold: 720.0.")
    drift = got[(D, "schema_drift_flag")]
    assert (drift.severity, drift.metric_value, drift.threshold_value) == ("warning", 1.0, 0.0)
    assert drift.details.endswith("Observed value: 1.0000; threshold: 0.0.")


def test_boundaries_are_strict(spark):
    d2, d3, d4 = D + dt.timedelta(1), D + dt.timedelta(2), D + dt.timedelta(3)
    got = _incidents(spark, [_row(comp=0.95), _row(d2, comp=0.85), _row(d3, comp=0.8499), _row(d4, delta=-0.36)])
    assert (D, "completeness_rate") not in got
    assert got[(d2, "completeness_rate")].severity == "warning"
    assert got[(d2, "completeness_rate")].threshold_value == 0.95
    assert got[(d3, "completeness_rate")].severity == "critical"
    delta = got[(d4, "record_count_delta")]
    assert (delta.severity, delta.metric_value, delta.threshold_value) == ("warning", -0.36, 0.35)


def test_small_threshold_prints_plainly(spark):
    warning = dict(DEFAULT_WARNING, duplicate_rate_max=0.0001)
    critical = dict(DEFAULT_CRITICAL, duplicate_rate_max=0.5)
    got = _incidents(spark, [_row(dup=0.0002)], Thresholds(warning=warning, critical=critical))
    assert got[(D, "duplicate_rate")].details.endswith("threshold: 0.0001.")


def test_threshold_errors_are_reported_together():
    with pytest.raises(ValueError) as missing:
        Thresholds(warning={"completeness_rate_min": 0.95}, critical=None)
    assert str(missing.value).count("is missing") == 9
    with pytest.raises(ValueError) as several:
        Thresholds(
            warning=dict(DEFAULT_WARNING, null_rate_max=True, freshness_lag_minutes_max=0, other=1),
            critical=dict(DEFAULT_CRITICAL, completeness_rate_min=0.99, duplicate_rate_max=2.0),
            failed_jobs_count_max=-1,
        )
    for part in (
        "warning null_rate_max is True",
        "warning freshness_lag_minutes_max is 0",
        "warning other is unknown",
        "critical completeness_rate_min is reached before",
        "critical duplicate_rate_max is 2.0",
        "failed_jobs_count_max is -1",
    ):
        assert part in str(several.value)
    same = dict(DEFAULT_WARNING)
    assert Thresholds(warning=same, critical=same).critical == same


def _python_tier(value, warn, crit, below):
    if below:
        return ("critical", crit) if value < crit else ("warning", warn) if value < warn else (None, None)
    return ("critical", crit) if value > crit else ("warning", warn) if value > warn else (None, None)


CHECKS = [
    ("completeness_rate", "completeness_rate_min", True, False),
    ("freshness_lag_minutes", "freshness_lag_minutes_max", False, False),
    ("duplicate_rate", "duplicate_rate_max", False, False),
    ("null_rate", "null_rate_max", False, False),
    ("record_count_delta", "record_count_delta_abs_max", False, True),
]


def test_incidents_match_brute_force(spark, sf001):
    metrics = quality.calculate_metrics(spark, sf001).collect()
    names = {r.source_id: r.source_name for r in spark.read.parquet(f"{sf001}/feed_sources.parquet").collect()}
    want = {}
    for m in metrics:
        for metric, key, below, use_abs in CHECKS:
            v = getattr(m, metric)
            sev, thr = _python_tier(abs(v) if use_abs else v, DEFAULT_WARNING[key], DEFAULT_CRITICAL[key], below)
            if sev:
                want[(m.source_id, m.batch_date, metric)] = (v, float(thr), sev)
        if m.schema_drift_flag:
            want[(m.source_id, m.batch_date, "schema_drift_flag")] = (1.0, 0.0, "warning")
        if m.failed_jobs_count > 0:
            want[(m.source_id, m.batch_date, "failed_jobs_count")] = (1.0, 0.0, "critical")
    got_rows = reports.build_incidents(spark, sf001).collect()
    got = {(r.source_id, r.batch_date, r.metric_name): (r.metric_value, r.threshold_value, r.severity) for r in got_rows}
    assert got == want
    for r in got_rows:
        name = names[r.source_id]
        assert r.title == f"{r.severity.upper()}: {name} breached {r.metric_name}"
        assert r.details == (
            f"Source {name} breached {r.metric_name} on {r.batch_date:%Y-%m-%d}. "
            f"Observed value: {r.metric_value:.4f}; threshold: {r.threshold_value}."
        )
    classified = reports.classify_thresholds(spark, sf001).collect()
    assert len(classified) == 5 * len(metrics)


def test_streaks_split_on_missing_days(spark):
    rows = [
        (1, dt.date(2026, 5, d), "null_rate", "critical" if d == 2 else "warning") for d in (1, 2, 3, 5, 6, 9)
    ]
    df = spark.createDataFrame(rows, "source_id long, batch_date date, metric_name string, severity string")
    got = sorted((r.first_date.day, r.last_date.day, r.days, r.critical_days) for r in breach_streaks(df).collect())
    assert got == [(1, 3, 3, 1), (5, 6, 2, 0), (9, 9, 1, 0)]


def test_classify_reports_every_metric(spark):
    m = spark.createDataFrame([_row(comp=0.9)], METRICS)
    got = {r.metric_name: (r.severity, r.threshold_value) for r in classify_thresholds(m).collect()}
    assert got["completeness_rate"] == ("warning", 0.95)
    assert got["null_rate"] == (None, None)
    assert len(got) == 5


def test_thresholds_from_nested_config():
    config = {
        "global": {"failed_jobs_count_max": 1},
        "severity": {"warning": dict(DEFAULT_WARNING), "critical": dict(DEFAULT_CRITICAL, null_rate_max=0.2)},
    }
    built = Thresholds.from_mapping(config)
    assert built.failed_jobs_count_max == 1 and built.critical["null_rate_max"] == 0.2
    with pytest.raises(ValueError, match="critical completeness_rate_min is missing"):
        Thresholds.from_mapping({"severity": {"warning": dict(DEFAULT_WARNING)}})
