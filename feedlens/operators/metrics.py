"""Quality metrics per batch.

Record-level work is two aggregations over column-pruned scans of the
records: per-batch sums and maxima, which combine map-side so their shuffle
is one row per task and batch, and the distinct (batch, record id) pairs for
the exact duplicate count, whose shuffle is keyed by the id as well so a
single huge batch is spread over many tasks. Only the per-batch counters,
one row per delivery, meet the manifests and the source registry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import is_missing, round_half_even
from feedlens.schemas import (
    CRITICAL_COLUMNS,
    DEFAULT_AS_OF,
    MEASURED_COLUMNS,
    NO_EVENT_LAG,
    METRICS_TABLE_COLUMNS,
)

def _floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def record_counters(
    records: DataFrame,
    *,
    critical: tuple[str, ...] = CRITICAL_COLUMNS,
    measured: tuple[str, ...] = MEASURED_COLUMNS,
    id_column: str = "external_record_id",
    time_column: str = "event_ts",
    batch_column: str = "batch_id",
    id_parts: int | None = None,
) -> DataFrame:
    """Per-batch counters behind the record-level metrics.

    Returns one row per ``batch_column`` value: ``n`` rows, missing critical
    and measured cells, non-NULL ids, distinct non-NULL ids and the newest
    event time. Columns are arguments so the counters work on any table.

    Two aggregations over column-pruned scans: the sums and maxima combine
    map-side into one row per task and batch, and the distinct ids are the
    only record-level shuffle, of (batch, id) pairs already de-duplicated
    within each task and keyed by both, so even one huge batch spreads evenly.
    With ``id_parts``, ids are compared in that many parts only, and no task
    has to hold those of all the rows it reads.
    """
    watched = list(dict.fromkeys([*critical, *measured]))
    missing = {c: is_missing(c, floating=_floating(records, c)).cast("long") for c in watched}
    sums = records.groupBy(batch_column).agg(
        F.count(F.lit(1)).alias("n"),
        sum((F.sum(missing[c]) for c in critical), F.lit(0)).alias("missing_critical"),
        sum((F.sum(missing[c]) for c in measured), F.lit(0)).alias("missing_measured"),
        F.count(F.col(id_column)).alias("id_values"),
        F.max(F.col(time_column).cast("timestamp")).alias("newest_event"),
    )
    pairs = records.where(F.col(id_column).isNotNull()).select(batch_column, id_column)
    if id_parts:
        pairs = pairs.repartition(id_parts, batch_column, id_column)
    distinct = pairs.distinct().groupBy(batch_column).agg(F.count(F.lit(1)).alias("distinct_ids"))
    joined = sums.join(distinct, batch_column, "left")
    return joined.select(
        F.col(batch_column).alias("batch_id"),
        "n",
        "missing_critical",
        "missing_measured",
        "id_values",
        F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("distinct_ids"),
        "newest_event",
    )


def completeness_expr(n: Column, missing_critical: Column, width: int = len(CRITICAL_COLUMNS)) -> Column:
    ratio = F.lit(1.0) - missing_critical.cast("double") / (n * width).cast("double")
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), ratio))
    return F.when(n == 0, F.lit(0.0)).otherwise(round_half_even(clamped, 4))


def null_rate_expr(n: Column, missing_measured: Column, width: int = len(MEASURED_COLUMNS)) -> Column:
    ratio = missing_measured.cast("double") / (n * width).cast("double")
    return F.when(n == 0, F.lit(1.0)).otherwise(round_half_even(F.greatest(F.lit(0.0), ratio), 4))


def duplicate_rate_expr(n: Column, id_values: Column, distinct_ids: Column) -> Column:
    ratio = (id_values - distinct_ids).cast("double") / n.cast("double")
    return F.when(n == 0, F.lit(0.0)).otherwise(round_half_even(F.greatest(F.lit(0.0), ratio), 4))


def freshness_lag_expr(received_at: Column, newest_event: Column) -> Column:
    micros = F.unix_micros(received_at.cast("timestamp")) - F.unix_micros(newest_event.cast("timestamp"))
    minutes = micros.cast("double") / F.lit(1e6) / F.lit(60.0)
    return F.when(newest_event.isNull(), F.lit(NO_EVENT_LAG)).otherwise(
        round_half_even(F.greatest(F.lit(0.0), minutes), 2)
    )


def record_count_delta_expr(n: Column, expected: Column) -> Column:
    ratio = (n - expected).cast("double") / expected.cast("double")
    message = F.concat(
        F.lit("expected_daily_records must be greater than 0, got "), expected.cast("string")
    )
    return F.when(expected.isNull() | (expected <= 0), F.raise_error(message).cast("double")).otherwise(
        round_half_even(ratio, 4)
    )


def schema_drift_expr(schema_hash: Column, expected_hash: Column) -> Column:
    return ~schema_hash.eqNullSafe(expected_hash)


def failed_jobs_expr(job_status: Column) -> Column:
    return F.when(job_status == F.lit("failed"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def batches_with_counters(batches: DataFrame, counters: DataFrame) -> DataFrame:
    """Attach record counters to each chosen delivery; deliveries without records get zeros."""
    joined = batches.join(counters, "batch_id", "left")
    return joined.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))


def calculate_metrics(
    batches: DataFrame,
    counters: DataFrame,
    sources: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One metrics row per batch: the seven metrics, the record count and the calculation time.

    ``batches`` holds the chosen delivery per batch key (manifest columns);
    ``counters`` comes from :func:`record_counters`. Batches of sources not
    in ``sources`` are dropped; a source expecting no records fails the query.
    """
    return metrics_from_counted(batches_with_counters(batches, counters), sources, as_of)


def metrics_from_counted(counted: DataFrame, sources: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Metrics of deliveries that already carry their record counters (see :func:`batches_with_counters`)."""
    registry = sources.select("source_id", "expected_daily_records")
    rows = counted.join(registry, "source_id")
    n = F.col("n")
    out = rows.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        completeness_expr(n, F.col("missing_critical")).alias("completeness_rate"),
        freshness_lag_expr(F.col("received_at"), F.col("newest_event")).alias("freshness_lag_minutes"),
        duplicate_rate_expr(n, F.col("id_values"), F.col("distinct_ids")).alias("duplicate_rate"),
        null_rate_expr(n, F.col("missing_measured")).alias("null_rate"),
        record_count_delta_expr(n, F.col("expected_daily_records")).alias("record_count_delta"),
        schema_drift_expr(F.col("schema_hash"), F.col("expected_schema_hash")).alias("schema_drift_flag"),
        failed_jobs_expr(F.col("job_status")).alias("failed_jobs_count"),
        n.alias("total_records"),
        F.lit(as_of).cast("timestamp").alias("calculated_at"),
    )
    return out.select(*METRICS_TABLE_COLUMNS)

