"""The three reporting marts and the roll-ups behind them.

Per-source "latest row" picks are aggregations over a struct that starts with
the ordering columns, not windows: they combine map-side and never hold a
source's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.ranking import with_position
from feedlens.schemas import METRIC_COLUMNS, UNRESOLVED

METRIC_VALUE_COLUMNS = (*METRIC_COLUMNS, "total_records", "calculated_at")


MONITORED_ATTRIBUTES = (
    "source_id",
    "source_name",
    "source_type",
    "domain",
    "owner_team",
    "expected_daily_records",
    "freshness_sla_minutes",
)


def active_sources(sources: DataFrame) -> DataFrame:
    """Active registry rows with the attributes monitoring needs, numbered by source id."""
    active = sources.where(F.col("is_active")).select(*MONITORED_ATTRIBUTES)
    return with_position(active, [F.col("source_id")])


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """The newest metrics row of each source: latest batch_date, then latest calculated_at."""
    carried = [c for c in metrics.columns if c not in ("source_id", "batch_date", "calculated_at")]
    newest = F.max(F.struct("batch_date", "calculated_at", *carried)).alias("_row")
    picked = metrics.groupBy("source_id").agg(newest)
    return picked.select("source_id", *[F.col(f"_row.{c}").alias(c) for c in metrics.columns if c != "source_id"])


def open_incident_rollup(incidents: DataFrame) -> DataFrame:
    """Per source with unresolved incidents: how many, and how many of them are critical."""
    unresolved = incidents.where(F.col("status").isin(*UNRESOLVED))
    return unresolved.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("open_incidents"),
        F.count_if(F.col("severity") == "critical").alias("critical_incidents"),
    )


def _status(critical: F.Column, open_count: F.Column, has_metrics: F.Column, drift: F.Column) -> F.Column:
    return (
        F.when(~has_metrics, F.lit("no_data"))
        .when(critical > 0, F.lit("critical"))
        .when(open_count > 0, F.lit("warning"))
        .when(drift, F.lit("warning"))
        .otherwise(F.lit("healthy"))
    )


def mart_source_status(sources: DataFrame, metrics: DataFrame, incidents: DataFrame) -> DataFrame:
    """Health of every active source: latest metrics, unresolved incidents and a status.

    The status takes the first match: no metrics -> no_data; an unresolved
    critical incident -> critical; any unresolved incident -> warning; drift
    in the latest batch -> warning; else healthy. Incidents of all dates count.
    """
    active = sources.where(F.col("is_active")).select("source_id", "source_name", "domain", "owner_team")
    latest = latest_metrics(metrics).select("source_id", "batch_date", *METRIC_COLUMNS).withColumn(
        "_has_metrics", F.lit(True)
    )
    rollup = open_incident_rollup(incidents)
    joined = active.join(latest, "source_id", "left").join(rollup, "source_id", "left")
    open_count = F.coalesce(F.col("open_incidents"), F.lit(0)).cast("bigint")
    status = _status(
        F.coalesce(F.col("critical_incidents"), F.lit(0)),
        open_count,
        F.coalesce(F.col("_has_metrics"), F.lit(False)),
        F.coalesce(F.col("schema_drift_flag"), F.lit(False)),
    )
    return joined.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "source_name",
        "domain",
        "owner_team",
        F.col("batch_date").alias("last_batch_date"),
        status.alias("status"),
        *METRIC_COLUMNS,
        open_count.alias("open_incidents"),
    )


def mart_daily_quality(metrics: DataFrame, sources: DataFrame) -> DataFrame:
    """Every metrics row with its source's name, domain and owner; inactive sources included."""
    names = sources.select("source_id", "source_name", "domain", "owner_team")
    return metrics.join(names, "source_id").select(
        F.col("batch_date").alias("metric_date"),
        "source_name",
        "domain",
        "owner_team",
        *METRIC_VALUE_COLUMNS,
    )


def mart_incident_summary(incidents: DataFrame, sources: DataFrame) -> DataFrame:
    """Every stored incident of a registered source, any status, with name, domain and owner."""
    names = sources.select("source_id", "source_name", "domain", "owner_team")
    return incidents.join(names, "source_id").select(
        "incident_id",
        "batch_date",
        "source_name",
        "domain",
        "owner_team",
        "metric_name",
        F.col("metric_value").cast("double").alias("metric_value"),
        F.col("threshold_value").cast("double").alias("threshold_value"),
        "severity",
        "status",
        "title",
        "details",
        "opened_at",
        "resolved_at",
    )


def team_incident_rollup(incidents: DataFrame, sources: DataFrame) -> DataFrame:
    """Unresolved incidents per owning team and severity, for routing to owners."""
    teams = sources.select("source_id", "owner_team")
    unresolved = incidents.where(F.col("status").isin(*UNRESOLVED)).join(teams, "source_id")
    return unresolved.groupBy("owner_team", "severity").agg(
        F.count(F.lit(1)).alias("unresolved"),
        F.count_if(F.col("status") == "acknowledged").alias("acknowledged"),
        F.count_distinct("source_id").alias("sources"),
        F.min("opened_at").alias("oldest_opened_at"),
    )
