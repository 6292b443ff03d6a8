"""Building blocks shared by the jobs: chosen batches, their counters and metrics."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.metrics import (
    batches_with_counters,
    calculate_metrics,
    completeness_expr,
    duplicate_rate_expr,
    failed_jobs_expr,
    freshness_lag_expr,
    null_rate_expr,
    record_counters,
    schema_drift_expr,
)
from feedlens.schemas import BATCH_KEY, DEFAULT_AS_OF, RECORD_INPUT_COLUMNS
from feedlens.sources.deliveries import current_batches
from feedlens.sources.tables import FeedTables


def parquet_batches(t: FeedTables) -> DataFrame:
    """The current parquet delivery of every batch key."""
    return current_batches(t.batch_manifests, "parquet")


def parquet_records(t: FeedTables) -> DataFrame:
    return t.batch_records.select(*RECORD_INPUT_COLUMNS)


#: Ranges of delivery ids that a scan is limited to.
ID_RANGES = 64


def id_ranges(batches: DataFrame) -> list[tuple[int, int]]:
    """At most ``ID_RANGES`` ranges that cover the ids of some deliveries and leave out wide gaps between them."""
    low, high, n = batches.agg(F.min("batch_id"), F.max("batch_id"), F.count_distinct("batch_id")).first()
    if not n:
        return []
    width = (high - low) // ID_RANGES + 1
    if high - low < 2 * n or width == 1:
        return [(low, high)]
    part = F.floor((F.col("batch_id") - low) / width)
    parts = batches.where("batch_id IS NOT NULL").groupBy(part).agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high"))
    ranges: list[tuple[int, int]] = []
    for first, last in sorted((r["low"], r["high"]) for r in parts.collect()):
        if ranges and first - ranges[-1][1] < width // 2:
            first = ranges.pop()[0]
        ranges.append((first, last))
    return ranges


def records_of(records: DataFrame, batches: DataFrame) -> DataFrame:
    """The records of some deliveries, whatever dates the records carry.

    Ranges of the deliveries' ids go to the scan as a filter, so Parquet
    statistics skip what lies outside of them.
    """
    within = [F.col("batch_id").between(F.lit(low), F.lit(high)) for low, high in id_ranges(batches)]
    near = records.where(reduce(or_, within, F.lit(False)) if len(within) != 1 else within[0])
    return near.join(batches.select("batch_id"), "batch_id", "left_semi")


def batch_measures(t: FeedTables) -> DataFrame:
    """Record-level metrics of every current parquet delivery, registry not consulted."""
    rows = batches_with_counters(parquet_batches(t), record_counters(parquet_records(t)))
    n = F.col("n")
    return rows.select(
        "source_id",
        "batch_date",
        "batch_id",
        completeness_expr(n, F.col("missing_critical")).alias("completeness_rate"),
        freshness_lag_expr(F.col("received_at"), F.col("newest_event")).alias("freshness_lag_minutes"),
        duplicate_rate_expr(n, F.col("id_values"), F.col("distinct_ids")).alias("duplicate_rate"),
        null_rate_expr(n, F.col("missing_measured")).alias("null_rate"),
        schema_drift_expr(F.col("schema_hash"), F.col("expected_schema_hash")).alias("schema_drift_flag"),
        failed_jobs_expr(F.col("job_status")).alias("failed_jobs_count"),
        n.alias("total_records"),
    )


def metrics_of(t: FeedTables, as_of: dt.datetime = DEFAULT_AS_OF, batches: DataFrame | None = None) -> DataFrame:
    """calculate_metrics over ``batches``, by default every current parquet delivery, of registered sources.

    Metrics that a warehouse holds are returned as they are stored.
    """
    if t.stored_metrics is not None:
        stored = t.stored_metrics
        return stored if batches is None else stored.join(batches.select(*BATCH_KEY), BATCH_KEY, "left_semi")
    records = parquet_records(t)
    if batches is None:
        batches = parquet_batches(t)
    else:
        records = records_of(records, batches)
    return calculate_metrics(batches, record_counters(records), t.feed_sources, as_of)


def measured_batches(t: FeedTables) -> DataFrame:
    """The batches that have metrics: those a warehouse holds, or else every current parquet delivery."""
    return parquet_batches(t) if t.stored_metrics is None else t.stored_metrics.select(*BATCH_KEY)


def newest_batches(t: FeedTables) -> DataFrame:
    """The measured batch of each source's newest batch date."""
    batches = measured_batches(t)
    newest = batches.groupBy("source_id").agg(F.max("batch_date").alias("batch_date"))
    return batches.join(newest, ["source_id", "batch_date"], "left_semi")
