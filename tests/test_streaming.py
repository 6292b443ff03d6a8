"""Streaming results equal the batch results, also when input arrives in parts across restarts."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedlens.operators.incidents import build_incidents
from feedlens.plans import quality, reports
from feedlens.schemas import MEASURED_COLUMNS
from feedlens.sources.tables import read_table
from feedlens.streaming import feeds

from tables import write_root

METRIC_COLUMNS = [
    "source_id", "batch_date", "completeness_rate", "freshness_lag_minutes", "duplicate_rate", "null_rate",
    "record_count_delta", "schema_drift_flag", "failed_jobs_count", "total_records",
]


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda row: tuple(map(str, row)))


def _split_root(src, dst, parts, streamed=("batch_manifests", "batch_records")):
    """Copy the tables, turning the streamed ones into folders of part files; return the later parts."""
    os.makedirs(dst)
    for name in ("feed_sources", "incident_state", "source_updates", "record_drops", "batch_manifests"):
        if name not in streamed:
            pq.write_table(pq.read_table(f"{src}/{name}.parquet"), f"{dst}/{name}.parquet")
    pending = []
    for name in streamed:
        table = pq.read_table(f"{src}/{name}.parquet")
        os.makedirs(f"{dst}/{name}.parquet")
        size = -(-table.num_rows // parts)
        chunks = [table.slice(i * size, size) for i in range(parts)]
        pq.write_table(chunks[0], f"{dst}/{name}.parquet/part-0.parquet")
        pending += [(f"{dst}/{name}.parquet/part-{i}.parquet", c) for i, c in enumerate(chunks) if i]
    return pending


def test_streamed_metrics_equal_batch_metrics(spark, sf001, scratch):
    streamed = feeds.stream_batch_metrics(spark, sf001, os.path.join(scratch, "state"))
    assert _rows(streamed, METRIC_COLUMNS) == _rows(quality.calculate_metrics(spark, sf001), METRIC_COLUMNS)


def test_restart_with_late_parts_gives_the_batch_result(spark, sf001, scratch):
    root = os.path.join(scratch, "tables")
    pending = _split_root(sf001, root, parts=3)
    state = os.path.join(scratch, "state")
    feeds.maintain_batch_metrics(spark, root, state)
    early = feeds.streamed_metrics(feeds.Warehouse(spark, state), read_table(spark, root, "feed_sources")).count()
    for path, chunk in pending:
        pq.write_table(chunk, path)
    wh = feeds.maintain_batch_metrics(spark, root, state)
    sources = read_table(spark, root, "feed_sources")
    final = feeds.streamed_metrics(wh, sources)
    assert early <= final.count()
    assert _rows(final, METRIC_COLUMNS) == _rows(quality.calculate_metrics(spark, sf001), METRIC_COLUMNS)
    incident_columns = ["source_id", "batch_date", "metric_name", "metric_value", "threshold_value", "severity"]
    streamed_incidents = build_incidents(final, sources)
    assert _rows(streamed_incidents, incident_columns) == _rows(reports.build_incidents(spark, sf001), incident_columns)


def test_ids_of_a_large_delivery_are_compared_in_parts(spark, scratch, monkeypatch):
    day, received = dt.date(2026, 5, 1), dt.datetime(2026, 5, 2, 1)
    root = write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 4, True)],
        manifests=[(10, 1, day, received, "success", "parquet")],
        records=[(10, 1, day, f"r{i % 4000}", dt.datetime(2026, 5, 1, 23), "{}") for i in range(5000)],
    )
    plans, append = {}, feeds.Warehouse.append

    def noted(wh, table, df, *args):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return append(wh, table, df, *args)

    monkeypatch.setattr(feeds.Warehouse, "append", noted)
    monkeypatch.setattr(feeds, "IDS_PER_TASK", 1000)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # less than the records take, more than their delivery's id
    try:
        wh = feeds.maintain_batch_metrics(spark, root, os.path.join(scratch, "state"))
        (row,) = feeds.streamed_metrics(wh, read_table(spark, root, "feed_sources")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (row.total_records, row.duplicate_rate) == (5000, 0.2)
    joins = [line for line in plans["stream_counters"].splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert re.search(r"hashpartitioning\(batch_id#\d+L, external_record_id#\d+, 6\), REPARTITION_BY_NUM", plans["stream_counters"])


def _small_parts(monkeypatch):
    """Compare about a thousand ids at a time; returns a list that gets the number of parts of each micro-batch."""
    parts, count = [], feeds.record_counters

    def noted(records, id_parts=None):
        parts.append(id_parts)
        return count(records, id_parts=id_parts)

    monkeypatch.setattr(feeds, "record_counters", noted)
    monkeypatch.setattr(feeds, "IDS_PER_TASK", 1000)
    return parts


def test_incidents_are_the_same_when_ids_are_compared_in_parts(spark, sf001, scratch, monkeypatch):
    parts = _small_parts(monkeypatch)
    streamed = feeds.stream_incidents(spark, sf001, os.path.join(scratch, "state"))
    assert _rows(streamed, streamed.columns) == _rows(reports.build_incidents(spark, sf001), streamed.columns)
    assert parts == [read_table(spark, sf001, "batch_records").count() // 1000 + 1] and parts[0] > 1


def test_the_status_board_is_the_same_when_ids_are_compared_in_parts(spark, sf001, scratch, monkeypatch):
    parts = _small_parts(monkeypatch)
    streamed = feeds.stream_source_status(spark, sf001, os.path.join(scratch, "state"))
    assert _rows(streamed, streamed.columns) == _rows(reports.mart_source_status(spark, sf001), streamed.columns)
    assert parts == [read_table(spark, sf001, "batch_records").count() // 1000 + 1] and parts[0] > 1


def test_a_repeated_micro_batch_counts_once_and_no_state_is_kept(spark, scratch):
    day, received = dt.date(2026, 5, 1), dt.datetime(2026, 5, 2, 1)
    root = write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 4, True)],
        manifests=[(10, 1, day, received, "success", "parquet")],
        records=[(10, 1, day, rid, dt.datetime(2026, 5, 1, 23), "{}") for rid in ("a", "a", "b", None)],
    )
    wh = feeds.maintain_batch_metrics(spark, root, os.path.join(scratch, "state"))
    sources = read_table(spark, root, "feed_sources")
    (want,) = feeds.streamed_metrics(wh, sources).collect()
    assert (want.total_records, want.duplicate_rate, want.freshness_lag_minutes) == (4, 0.25, 120.0)
    arrived = read_table(spark, root, "batch_records").select("batch_id", *MEASURED_COLUMNS)
    feeds.count_arrivals(wh, arrived, 0)
    assert feeds.streamed_metrics(wh, sources).collect() == [want]
    feeds.count_arrivals(wh, arrived, 1)
    assert feeds.streamed_metrics(wh, sources).first().total_records == 8
    assert not [name for name, _, _ in os.walk(wh.root) if os.path.basename(name) == "state" and name != wh.root]


def test_ingest_stores_each_record_once_and_quarantines_unknown(spark, sf001, scratch):
    root = os.path.join(scratch, "tables")
    # Manifests are known up front; records arrive in two parts.
    pending = _split_root(sf001, root, parts=2, streamed=("batch_records",))
    state = os.path.join(scratch, "state")
    feeds.ingest_records(spark, root, state)
    for path, chunk in pending:
        pq.write_table(chunk, path)
    stored_path, quarantine_path = feeds.ingest_records(spark, root, state)
    feeds.ingest_records(spark, root, state)
    stored = feeds.read_ingested(spark, stored_path)
    records = read_table(spark, sf001, "batch_records")
    known = read_table(spark, sf001, "batch_manifests").select("batch_id").distinct()
    assert stored.count() == records.join(known, "batch_id", "left_semi").count()
    assert spark.read.parquet(quarantine_path).count() == records.join(known, "batch_id", "left_anti").count()
    columns = ["batch_id", "external_record_id", "event_ts", "customer_id", "status", "payload"]
    want = records.join(known, "batch_id", "left_semi")
    assert _rows(stored, columns) == _rows(want, columns)


def test_records_of_a_date_are_stored_together(spark, sf001, scratch):
    root = os.path.join(scratch, "tables")
    for path, chunk in _split_root(sf001, root, parts=4, streamed=("batch_records",)):
        pq.write_table(chunk, path)
    whole = pq.read_table(f"{sf001}/batch_records.parquet")
    pq.write_table(whole, f"{root}/batch_records.parquet/part-4.parquet")  # every date arrives in two files or more
    stored_path, _ = feeds.ingest_records(spark, root, os.path.join(scratch, "state"))
    stored = feeds.read_ingested(spark, stored_path)
    assert stored.select("batch_date", F.input_file_name()).distinct().count() == stored.select("batch_date").distinct().count()
