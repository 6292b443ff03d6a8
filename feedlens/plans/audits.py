"""Audit and delivery jobs over the tables under ``root``: record lines, schema checks, deliveries.

Every job takes ``(spark, root)`` and returns a lazy DataFrame, except
:func:`constraint_audit`, which also writes each check's findings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import validation
from feedlens.plans.common import metrics_of, parquet_batches, parquet_records
from feedlens.plans.storage import Warehouse
from feedlens.schemas import NO_EVENT_LAG
from feedlens.session import prepare, scratch_path
from feedlens.sources import deliveries as delivery_ops
from feedlens.sources.lines import coerce_lines, line_failures, parse_lines
from feedlens.sources.tables import FeedTables

DEFAULT_SPAN = (dt.date(2026, 5, 1), dt.date(2026, 6, 29))


def _tables(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(prepare(spark), root)


def coerce_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed records parsed from the raw JSON lines of jsonl deliveries."""
    return coerce_lines(parse_lines(_tables(spark, root).record_drops))


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Every contract violation in the raw record lines, collected at once."""
    return line_failures(parse_lines(_tables(spark, root).record_drops))


def check_row_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the registry, manifests and stored incidents that break a not-null, range or allowed-value rule."""
    t = _tables(spark, root)
    parts = [validation.row_rule_violations(getattr(t, name), name) for name in validation.ROW_RULES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that occur more than once where uniqueness is required."""
    t = _tables(spark, root)
    out = None
    for table_name, columns, mode in validation.UNIQUE_KEYS:
        table = getattr(t, table_name)
        if mode == "parquet_deliveries":
            table = table.where(F.col("file_format") == "parquet")
            part = validation.repeated_keys(table, table_name, columns, count_distinct="batch_id")
        else:
            part = validation.repeated_keys(table, table_name, columns)
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose referenced parent does not exist, counted per orphan value."""
    t = _tables(spark, root)
    out = None
    for child, column, parent, parent_column in validation.FOREIGN_KEYS:
        part = validation.orphans(getattr(t, child), child, column, getattr(t, parent), parent_column)
        out = part if out is None else out.unionByName(part)
    return out


def _parquet_deliveries(t: FeedTables) -> DataFrame:
    """Each parquet delivery once (repeated manifest rows are copies)."""
    return t.batch_manifests.where(F.col("file_format") == "parquet").dropDuplicates(["batch_id"])


def schema_signature(spark: SparkSession, root: str) -> DataFrame:
    """Signature derived from each parquet delivery's payload keys, against the declared one."""
    t = _tables(spark, root)
    return validation.schema_signatures(_parquet_deliveries(t), t.batch_records.select("batch_id", "payload"))


def drift_keys_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Unexpected payload keys per source, when they appeared and whether manifests declared them."""
    t = _tables(spark, root)
    return validation.drift_keys_by_source(_parquet_deliveries(t), t.batch_records.select("batch_id", "payload"))


def current_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every batch key resolved to its latest delivery in any format, with delivery counts."""
    return delivery_ops.current_deliveries(_tables(spark, root).batch_manifests)


def missing_deliveries(
    spark: SparkSession, root: str, start_date=DEFAULT_SPAN[0], end_date=DEFAULT_SPAN[1]
) -> DataFrame:
    """Active source-days in the monitored span without any delivery."""
    t = _tables(spark, root)
    return delivery_ops.missing_deliveries(t.feed_sources, t.batch_manifests, str(start_date), str(end_date))


def freshness_lag_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of delivery lag per source (sentinel lags left out)."""
    metrics = metrics_of(_tables(spark, root)).where(F.col("freshness_lag_minutes") != F.lit(NO_EVENT_LAG))
    lag = F.col("freshness_lag_minutes")
    return metrics.groupBy("source_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("batches"),
        F.percentile_approx(lag, 0.5, accuracy).alias("p50_lag"),
        F.percentile_approx(lag, 0.95, accuracy).alias("p95_lag"),
    )


def approx_duplicate_rate(spark: SparkSession, root: str, relative_error: float = 0.01) -> DataFrame:
    """Duplicate rate per batch from a HyperLogLog estimate of distinct ids.

    Sketches combine map-side per batch, so unlike the exact rate no shuffle
    keyed by record id is needed; for very large batches this is the cheap
    form of the metric.
    """
    t = _tables(spark, root)
    per_batch = parquet_records(t).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("external_record_id").alias("id_values"),
        F.approx_count_distinct("external_record_id", relative_error).alias("distinct_estimate"),
    )
    rows = parquet_batches(t).join(per_batch, "batch_id", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    rate = (F.col("id_values") - F.col("distinct_estimate")).cast("double") / n.cast("double")
    return rows.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        F.when(n == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), rate)).alias("duplicate_rate"),
    )


AUDIT_CHECKS = (
    ("row_constraints", check_row_constraints),
    ("unique_keys", check_unique_keys),
    ("foreign_keys", check_foreign_keys),
    ("record_lines", validate_records),
)


def constraint_audit(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Run every schema check, write each check's full findings under ``output``, count them.

    ``output`` defaults to a fresh folder under the session's checkpoint
    folder. Findings of earlier audits stay there as older versions of the
    tables. Returns one row per check, 0 when it found nothing.
    """
    prepare(spark)
    findings = Warehouse(spark, output or scratch_path(spark, "constraint-audit"))
    counts = []
    for name, job in AUDIT_CHECKS:
        found = findings.write(name, job(spark, root)).agg(F.count(F.lit(1)).alias("violations"))
        counts.append(found.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
