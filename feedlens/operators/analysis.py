"""Analyst queries over the marts: boards, queues, windows, series and top-k lists.

Reports that are read in a given order carry a 1-based ``position`` computed
by :func:`feedlens.functions.with_position`; top-k lists use
``orderBy().limit()``, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.ranking import with_position
from feedlens.schemas import METRIC_COLUMNS, UNRESOLVED

STATUS_LABELS = {"healthy": "Healthy", "warning": "Warning", "critical": "Critical", "no_data": "No data"}
PRIORITY = ("critical", "warning", "no_data", "healthy")
TREND_METRICS = (
    "completeness_rate",
    "freshness_lag_minutes",
    "duplicate_rate",
    "null_rate",
    "record_count_delta",
    "failed_jobs_count",
)
SERIES_METRICS = ("completeness_rate", "duplicate_rate")
BOARD_COLUMNS = (
    "source_name",
    "domain",
    "owner_team",
    "status",
    "completeness_rate",
    "freshness_lag_minutes",
    "duplicate_rate",
    "null_rate",
    "record_count_delta",
    "open_incidents",
)


def status_board(status: DataFrame) -> DataFrame:
    """The status panel: sources by status code alphabetically, then name."""
    board = status.select("source_id", *BOARD_COLUMNS)
    ranked = with_position(board, [F.col("status"), F.col("source_name"), F.col("source_id")])
    return ranked.drop("source_id")


def triage_queue(status: DataFrame, by_priority: bool = False) -> DataFrame:
    """Sources in triage order: status, most unresolved incidents first, then name.

    By default status sorts alphabetically; ``by_priority`` sorts critical,
    warning, no_data, healthy, then any other code.
    """
    if by_priority:
        rank = F.array_position(F.array(*[F.lit(p) for p in PRIORITY]), F.col("status"))
        first = F.when(rank == 0, F.lit(len(PRIORITY) + 1)).otherwise(rank)
    else:
        first = F.col("status")
    keyed = status.withColumn("_first", first)
    ranked = with_position(
        keyed, [F.col("_first"), F.col("open_incidents").desc(), F.col("source_name"), F.col("source_id")]
    )
    return ranked.drop("_first")


def _round3(column: str) -> F.Column:
    return F.rint(F.col(column) * F.lit(1000.0)) / F.lit(1000.0)


def status_display(status: DataFrame) -> DataFrame:
    """Status rows for display: readable labels, four rates at three places (half to even)."""
    label = F.col("status")
    mapped = None
    for code, text in STATUS_LABELS.items():
        mapped = (F.when if mapped is None else mapped.when)(label == F.lit(code), F.lit(text))
    return status.select(
        "source_name",
        "domain",
        "owner_team",
        "last_batch_date",
        mapped.otherwise(label).alias("status"),
        _round3("completeness_rate").alias("completeness_rate"),
        "freshness_lag_minutes",
        _round3("duplicate_rate").alias("duplicate_rate"),
        _round3("null_rate").alias("null_rate"),
        _round3("record_count_delta").alias("record_count_delta"),
        "schema_drift_flag",
        "failed_jobs_count",
        "open_incidents",
    )


def status_kpis(status: DataFrame) -> DataFrame:
    """One row of headline counts over the status mart."""
    return status.agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_if(F.col("status") == "critical").alias("critical_sources"),
        F.count_if(F.col("status") == "warning").alias("warning_sources"),
        F.coalesce(F.sum("open_incidents"), F.lit(0)).cast("bigint").alias("open_incidents"),
    )


def quality_window(daily: DataFrame, as_of_date: dt.date | str, days: int) -> DataFrame:
    """Daily quality rows from ``as_of_date - days`` onwards (no upper bound)."""
    if days < 0:
        raise ValueError(f"days must be at least 0, got {days}")
    start = F.date_sub(F.lit(str(as_of_date)).cast("date"), days)
    return daily.where(F.col("metric_date") >= start)


def recent_quality(daily: DataFrame, as_of_date: dt.date | str, days: int = 60) -> DataFrame:
    """The recent window of daily quality rows, by date then source name."""
    window = quality_window(daily, as_of_date, days)
    return with_position(window, [F.col("metric_date"), F.col("source_name")])


def latest_snapshot(daily: DataFrame, as_of_date: dt.date | str, days: int = 60) -> DataFrame:
    """The newest row per source name within the window; silent sources drop out."""
    window = quality_window(daily, as_of_date, days).where(F.col("source_name").isNotNull())
    values = [*METRIC_COLUMNS, "total_records"]
    picked = window.groupBy("source_name").agg(F.max(F.struct("metric_date", *values)).alias("_row"))
    return picked.select("source_name", *[F.col(f"_row.{c}").alias(c) for c in ("metric_date", *values)])


def reporting_sources(daily: DataFrame, as_of_date: dt.date | str, days: int = 60) -> DataFrame:
    """Distinct source names that reported within the window, in code-point order."""
    names = quality_window(daily, as_of_date, days).select("source_name").dropna().distinct()
    return with_position(names, [F.col("source_name")])


def trend(daily: DataFrame, metric: str, as_of_date: dt.date | str, days: int = 60) -> DataFrame:
    """Daily series (metric_date, value) of one metric over the window of ``daily``."""
    if metric not in TREND_METRICS:
        raise ValueError(f"metric must be one of {', '.join(TREND_METRICS)}; got {metric!r}")
    return quality_window(daily, as_of_date, days).select("metric_date", F.col(metric).cast("double").alias("value"))


def metric_trend(
    daily: DataFrame, source_name: str, metric: str = "completeness_rate", as_of_date="2026-07-10", days: int = 60
) -> DataFrame:
    """Daily series of one metric for one source within the window."""
    return trend(daily.where(F.col("source_name") == F.lit(source_name)), metric, as_of_date, days)


def newest_days(daily: DataFrame, limit: int = 14) -> DataFrame:
    """The ``limit`` newest daily rows, position 1 the newest."""
    rows = daily.orderBy(F.col("metric_date").desc(), F.col("source_name")).limit(limit)
    # At most ``limit`` rows remain, so a single ordered window is fine here.
    newest_first = Window.orderBy(F.col("metric_date").desc(), F.col("source_name"))
    return rows.select(F.row_number().over(newest_first).cast("int").alias("position"), *daily.columns)


def source_history(daily: DataFrame, source_name: str, limit: int = 14) -> DataFrame:
    """The ``limit`` newest daily rows of one source, position 1 the newest."""
    return newest_days(daily.where(F.col("source_name") == F.lit(source_name)), limit)


def metric_series(daily: DataFrame, metric: str = "completeness_rate") -> DataFrame:
    """Long-format (time, metric, value) series labelled by source name, for charting."""
    if metric not in SERIES_METRICS:
        raise ValueError(f"metric must be one of {', '.join(SERIES_METRICS)}; got {metric!r}")
    return daily.select(
        F.col("metric_date").cast("timestamp").alias("time"),
        F.col("source_name").alias("metric"),
        F.col(metric).cast("double").alias("value"),
    )


def _newest_incidents_first():
    return [
        F.col("opened_at").desc(),
        F.col("batch_date").desc(),
        F.col("source_name"),
        F.col("metric_name"),
        F.col("incident_id"),
    ]


def recent_incidents(summary: DataFrame, limit: int = 200, status: str | None = None) -> DataFrame:
    """The ``limit`` most recently opened incidents, then optionally only one status."""
    top = summary.orderBy(*_newest_incidents_first()).limit(limit)
    # The limit bounds this window to ``limit`` rows.
    ranked = top.select(
        F.row_number().over(Window.orderBy(*_newest_incidents_first())).cast("int").alias("position"),
        *summary.columns,
    )
    if status is not None:
        ranked = ranked.where(F.col("status") == F.lit(status))
    return ranked


def open_incident_queue(summary: DataFrame) -> DataFrame:
    """Unresolved incidents, critical before warning, newest first."""
    unresolved = summary.where(F.col("status").isin(*UNRESOLVED))
    order = [F.col("severity"), *_newest_incidents_first()]
    return with_position(unresolved, order)


def open_incident_count(incidents: DataFrame) -> DataFrame:
    """Unresolved incidents of every source, registered or not, with a colour band."""
    counted = incidents.agg(F.count_if(F.col("status").isin(*UNRESOLVED)).alias("open_incidents"))
    n = F.col("open_incidents")
    band = F.when(n == 0, "green").when(n <= 2, "orange").otherwise("red")
    return counted.select(n.cast("bigint").alias("open_incidents"), band.alias("band"))


def batch_audit(deliveries: DataFrame, row_counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Current delivery of every batch key with source name, declared drift, row count and job outcome."""
    names = sources.select("source_id", "source_name")
    rows = deliveries.join(names, "source_id").join(row_counts, "batch_id", "left")
    audit = rows.select(
        "source_name",
        "batch_date",
        "received_at",
        "schema_version",
        (~F.col("schema_hash").eqNullSafe(F.col("expected_schema_hash"))).alias("schema_drift"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "job_status",
        "error_message",
        "source_id",
    )
    ranked = with_position(audit, [F.col("batch_date").desc(), F.col("source_name"), F.col("source_id")])
    return ranked.drop("source_id")
