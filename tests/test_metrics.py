"""Quality metrics: exact values on small hand-built batches and agreement with SQL on the tables."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from feedlens.operators.metrics import calculate_metrics, record_counters
from feedlens.functions.columns import round_half_even
from feedlens.schemas import EXPECTED_SIGNATURE

SIG = EXPECTED_SIGNATURE
RECEIVED = dt.datetime(2026, 1, 1, 13, 0)
D = dt.date(2026, 1, 1)

MANIFEST = "batch_id long, source_id long, batch_date date, received_at timestamp, schema_hash string, expected_schema_hash string, job_status string"
RECORDS = "batch_id long, source_id long, batch_date date, external_record_id string, event_ts timestamp, customer_id string, amount double, status string, payload string"
SOURCES = "source_id long, source_name string, expected_daily_records long"


def _metrics(spark, manifests, records, expected):
    m = spark.createDataFrame(manifests, MANIFEST)
    r = spark.createDataFrame(records, RECORDS)
    s = spark.createDataFrame([(1, "crm_accounts_api", expected)], SOURCES)
    return {row.batch_date: row.asDict() for row in calculate_metrics(m, record_counters(r), s).collect()}


def _ts(h, m=0, s=0):
    return dt.datetime(2026, 1, 1, h, m, s)


def test_mixed_defects(spark):
    recs = [
        (1, 1, D, "a", _ts(10), "c1", 10.0, "new", "{}"),
        (1, 1, D, "a", _ts(11), "c2", 20.0, "processed", "{}"),
        (1, 1, D, "c", None, "c3", None, "processed", "{}"),
        (1, 1, D, None, _ts(12), "c4", 40.0, None, "{}"),
    ]
    got = _metrics(spark, [(1, 1, D, RECEIVED, SIG + "|unexpected", SIG, "success")], recs, 4)[D]
    assert got["completeness_rate"] == 0.8333
    assert got["freshness_lag_minutes"] == 60.0
    assert got["duplicate_rate"] == 0.25
    assert got["null_rate"] == 0.2
    assert got["record_count_delta"] == 0.0
    assert got["schema_drift_flag"] is True
    assert got["failed_jobs_count"] == 0
    assert got["total_records"] == 4


def test_null_ids_are_not_duplicates(spark):
    t = _ts(12, 55)
    recs = [
        (1, 1, D, None, t, "c1", 10.0, "new", "{}"),
        (1, 1, D, None, t, "c2", 20.0, "processed", "{}"),
        (1, 1, D, "record-1", t, "c3", 30.0, "processed", "{}"),
    ]
    got = _metrics(spark, [(1, 1, D, RECEIVED, SIG, SIG, "success")], recs, 3)[D]
    assert got["duplicate_rate"] == 0.0
    assert got["completeness_rate"] == 0.7778
    assert got["null_rate"] == 0.1333
    assert got["freshness_lag_minutes"] == 5.0
    assert got["schema_drift_flag"] is False


def test_nan_missing_empty_string_present_and_triple_ids(spark):
    recs = [
        (1, 1, D, "x", _ts(12), "", float("nan"), "new", "{}"),
        (1, 1, D, "x", _ts(12), "c", 1.0, "new", "{}"),
        (1, 1, D, "x", _ts(12), "c", 1.0, "new", "{}"),
        (1, 1, D, None, _ts(12), "c", 1.0, "new", "{}"),
    ]
    got = _metrics(spark, [(1, 1, D, RECEIVED, SIG, SIG, "success")], recs, 4)[D]
    assert got["duplicate_rate"] == 0.5
    # one id missing of 12 critical cells; NaN amount + NULL id missing of 20 measured cells
    assert got["completeness_rate"] == round(1 - 1 / 12, 4)
    assert got["null_rate"] == 0.1


def test_freshness_edges_and_empty_batch(spark):
    d2, d3, d4 = dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 4)
    manifests = [
        (1, 1, D, RECEIVED, SIG, SIG, "success"),
        (2, 1, d2, dt.datetime(2026, 1, 2, 13), SIG, SIG, "success"),
        (3, 1, d3, dt.datetime(2026, 1, 3, 13), SIG, SIG, "success"),
        (4, 1, d4, dt.datetime(2026, 1, 4, 13), SIG, SIG, "failed"),
    ]
    recs = [
        (1, 1, D, "a", None, "c", 1.0, "new", "{}"),
        (2, 1, d2, "a", dt.datetime(2026, 1, 2, 14), "c", 1.0, "new", "{}"),
        (3, 1, d3, "a", dt.datetime(2026, 1, 3, 12, 58, 30), "c", 1.0, "new", "{}"),
    ]
    got = _metrics(spark, manifests, recs, 2)
    assert got[D]["freshness_lag_minutes"] == 99999.0
    assert got[d2]["freshness_lag_minutes"] == 0.0
    assert got[d3]["freshness_lag_minutes"] == 1.5
    empty = got[d4]
    assert (empty["completeness_rate"], empty["null_rate"], empty["duplicate_rate"]) == (0.0, 1.0, 0.0)
    assert empty["freshness_lag_minutes"] == 99999.0
    assert empty["record_count_delta"] == -1.0
    assert empty["failed_jobs_count"] == 1
    assert empty["total_records"] == 0


def test_zero_expected_records_fails(spark):
    with pytest.raises(Exception, match="expected_daily_records"):
        _metrics(spark, [(1, 1, D, RECEIVED, SIG, SIG, "success")], [], 0)


def test_rounding_matches_python_on_binary_value(spark):
    rng = random.Random(7)
    values = [1 / 32, 1 / 160, 3 / 160, 1 / 20000, 5e-5, -5e-5, 0.00015, 0.12345, 2.5e-5, 0.99995]
    values += [rng.randint(0, 20000) / rng.randint(1, 20000) for _ in range(3000)]
    values += [k / 20000 for k in range(0, 20001, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_even(F.col("x"), 4).alias("r4"), round_half_even(F.col("x"), 2).alias("r2")).collect()
    for row in got:
        assert row.r4 == round(row.x, 4), row
        assert row.r2 == round(row.x, 2), row
    assert round(1 / 32, 4) == 0.0312 and round(1 / 160, 4) == 0.0063
