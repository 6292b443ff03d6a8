"""Plan checks: built-in expressions only on the metric path, pruned scans, pushed filters, empty inputs."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions.ranking import with_position
from feedlens.plans import quality
from feedlens.sources.tables import FeedTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_use_no_python_and_never_read_payload(spark, sf001):
    plan = _plan(quality.calculate_metrics(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "batch_records" in line]
    assert scans and all("payload" not in line for line in scans)


def test_date_range_reaches_the_records_scan(spark, sf001):
    t = FeedTables(spark, sf001)
    start = F.lit("2026-05-01").cast("date")
    in_range = (F.col("batch_date") >= start) & (F.col("batch_date") < F.date_add(start, 7))
    plan = _plan(t.batch_records.where(in_range).select("batch_id"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters" in scan and "GreaterThanOrEqual(batch_date" in scan


def test_positions_on_empty_input(spark):
    df = spark.createDataFrame([], "id long, name string")
    assert with_position(df, [F.col("id")]).collect() == []


def test_positions_with_one_row(spark):
    df = spark.createDataFrame([(5, dt.date(2026, 1, 1))], "id long, d date")
    assert [tuple(r) for r in with_position(df, [F.col("d")]).collect()] == [(1, 5, dt.date(2026, 1, 1))]


def test_record_level_shuffle_carries_only_id_pairs(spark, sf001):
    plan = _plan(quality.calculate_metrics(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    pair_shuffles = [line for line in exchanges if "external_record_id" in line]
    assert len(pair_shuffles) == 1
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "batch_records" in line]
    narrow = [line for line in scans if "ReadSchema: struct<batch_id:bigint,external_record_id:string>" in line]
    assert narrow, scans
