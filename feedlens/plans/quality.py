"""Quality-metric jobs: one row per batch, read from the tables under ``root``.

Every job takes ``(spark, root)``: a session and the folder holding the input
tables. A batch is the current parquet delivery of a (source_id, batch_date)
key; its records are the batch_records rows with its batch_id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.metrics import record_count_delta_expr
from feedlens.plans.common import batch_measures, metrics_of, parquet_batches
from feedlens.schemas import BATCH_KEY, DEFAULT_AS_OF
from feedlens.session import prepare
from feedlens.sources.tables import FeedTables


def _tables(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(prepare(spark), root)


def _measure(spark: SparkSession, root: str, column: str) -> DataFrame:
    return batch_measures(_tables(spark, root)).select(
        F.col("source_id").cast("bigint").alias("source_id"), "batch_date", column
    )


def total_records(spark: SparkSession, root: str) -> DataFrame:
    """Record count of each batch, repeats and all-NULL rows included; 0 without records."""
    return _measure(spark, root, "total_records")


def completeness_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of present cells among the critical fields (id, event time, customer) per batch."""
    return _measure(spark, root, "completeness_rate")


def null_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing cells among the five measured fields per batch; 1 for an empty batch."""
    return _measure(spark, root, "null_rate")


def duplicate_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of a batch's records whose id repeats an earlier one in the same batch."""
    return _measure(spark, root, "duplicate_rate")


def freshness_lag_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes from a batch's newest event to receipt; 99999 without event times."""
    return _measure(spark, root, "freshness_lag_minutes")


def schema_drift_flag(spark: SparkSession, root: str) -> DataFrame:
    """Whether a batch's declared schema signature differs from the expected one."""
    t = _tables(spark, root)
    return parquet_batches(t).select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        (~F.col("schema_hash").eqNullSafe(F.col("expected_schema_hash"))).alias("schema_drift_flag"),
    )


def failed_jobs_count(spark: SparkSession, root: str) -> DataFrame:
    """1 when a batch's ingestion job failed, else 0; earlier deliveries do not add up."""
    t = _tables(spark, root)
    return parquet_batches(t).select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        F.when(F.col("job_status") == "failed", 1).otherwise(0).cast("int").alias("failed_jobs_count"),
    )


def record_count_delta(spark: SparkSession, root: str) -> DataFrame:
    """Signed relative difference between a batch's record count and its source's expectation."""
    t = _tables(spark, root)
    registry = t.feed_sources.select("source_id", "expected_daily_records")
    rows = batch_measures(t).select(*BATCH_KEY, "total_records").join(registry, "source_id")
    return rows.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        record_count_delta_expr(F.col("total_records"), F.col("expected_daily_records")).alias(
            "record_count_delta"
        ),
    )


def calculate_metrics(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One quality row per batch of a registered source: seven metrics, count, calculation time."""
    return metrics_of(_tables(spark, root), as_of)
