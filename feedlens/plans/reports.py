"""Incident, mart and analyst jobs over the tables under ``root``.

Every job takes ``(spark, root)`` plus keyword parameters with the defaults
the dashboards use. Marts and analyst queries also take a ``warehouse``: they
then report the registry, metrics and incidents that monitoring runs stored
there, and measure nothing again. Ordered reports run when called; the others
are lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import analysis, incidents, marts
from feedlens.operators.incidents import Thresholds
from feedlens.plans.common import measured_batches, metrics_of, newest_batches, parquet_batches
from feedlens.plans.storage import Warehouse
from feedlens.schemas import BATCH_KEY, DEFAULT_AS_OF
from feedlens.session import prepare
from feedlens.sources.deliveries import current_batches
from feedlens.sources.lines import non_blank
from feedlens.sources.tables import FeedTables

DEFAULT_WINDOW_END = dt.date(2026, 7, 10)


def _tables(spark: SparkSession, root: str, warehouse: str | None = None) -> FeedTables:
    stored = Warehouse(spark, warehouse).stored_inputs() if warehouse else None
    return FeedTables(prepare(spark), root, stored)


def _registered_batches(t: FeedTables) -> DataFrame:
    return parquet_batches(t).join(t.feed_sources.select("source_id"), "source_id", "left_semi")


def _incidents_of(t: FeedTables, thresholds: Thresholds | None = None, as_of: dt.datetime = DEFAULT_AS_OF):
    return incidents.build_incidents(metrics_of(t, as_of), t.feed_sources, thresholds)


def _status_of(t: FeedTables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.mart_source_status(t.feed_sources, metrics_of(t, as_of, newest_batches(t)), t.incident_state)


def _daily_of(t: FeedTables, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return marts.mart_daily_quality(metrics_of(t, as_of), t.feed_sources)


def _recent_of(t: FeedTables, as_of_date, days: int, names: DataFrame | None = None) -> DataFrame:
    """Daily quality of the batches from ``days`` before a date on, measured for these alone; ``names`` limits the sources."""
    since = F.date_sub(F.lit(str(as_of_date)).cast("date"), days)
    return _daily_of_sources(t, measured_batches(t).where(F.col("batch_date") >= since), names)


def _daily_of_sources(t: FeedTables, batches: DataFrame, names: DataFrame | None) -> DataFrame:
    if names is not None:
        chosen = t.feed_sources.join(names, "source_name", "left_semi").select("source_id")
        batches = batches.join(chosen, "source_id", "left_semi")
    return marts.mart_daily_quality(metrics_of(t, batches=batches), t.feed_sources)


def _summary_of(t: FeedTables) -> DataFrame:
    return marts.mart_incident_summary(t.incident_state, t.feed_sources)


def _first_source_name(t: FeedTables) -> DataFrame:
    """One row: the name of the registered source with the smallest id."""
    return t.feed_sources.agg(F.min_by("source_name", "source_id").alias("source_name"))


# ---- incidents -------------------------------------------------------------


def classify_thresholds(spark: SparkSession, root: str, thresholds: Thresholds | None = None) -> DataFrame:
    """Severity and crossed threshold of each numeric metric of each batch."""
    t = _tables(spark, root)
    return incidents.classify_thresholds(metrics_of(t), thresholds)


def schema_drift_incidents(spark: SparkSession, root: str) -> DataFrame:
    """A warning for every batch whose declared schema signature drifted."""
    return incidents.schema_drift_incidents(_registered_batches(_tables(spark, root)))


def failed_job_incidents(spark: SparkSession, root: str, failed_jobs_count_max: float = 0) -> DataFrame:
    """A critical for every batch whose job failed beyond the allowed count."""
    return incidents.failed_job_incidents(_registered_batches(_tables(spark, root)), failed_jobs_count_max)


def render_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Title, details and initial status of every raised incident."""
    t = _tables(spark, root)
    return incidents.render_incidents(incidents.breaches(metrics_of(t)), t.feed_sources)


def build_incidents(spark: SparkSession, root: str, thresholds: Thresholds | None = None) -> DataFrame:
    """Zero to seven incidents per batch: threshold breaches, drift and failed jobs, with text."""
    return _incidents_of(_tables(spark, root), thresholds)


def breach_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Raised incidents and distinct sources per metric and severity."""
    return incidents.breach_matrix(_incidents_of(_tables(spark, root)))


def breach_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days on which a source breached the same metric."""
    return incidents.breach_streaks(_incidents_of(_tables(spark, root)))


# ---- marts -----------------------------------------------------------------


def active_sources(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Registry of active sources with the attributes monitoring needs, ordered by id."""
    return marts.active_sources(_tables(spark, root, warehouse).feed_sources)


def latest_metrics(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The newest metrics row of each source that has any."""
    t = _tables(spark, root, warehouse)
    return marts.latest_metrics(metrics_of(t, batches=newest_batches(t)))


def open_incident_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Unresolved stored incidents per source, and the critical ones among them."""
    return marts.open_incident_rollup(_tables(spark, root, warehouse).incident_state)


def mart_source_status(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Health status of every active source with latest metrics and unresolved incidents."""
    return _status_of(_tables(spark, root, warehouse))


def mart_daily_quality(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every metrics row with its source's name, domain and owner."""
    return _daily_of(_tables(spark, root, warehouse))


def mart_incident_summary(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every stored incident with its source's name, domain and owner."""
    return _summary_of(_tables(spark, root, warehouse))


def team_incident_rollup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Unresolved stored incidents per owning team and severity."""
    t = _tables(spark, root, warehouse)
    return marts.team_incident_rollup(t.incident_state, t.feed_sources)


# ---- analyst queries --------------------------------------------------------


def status_board(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Active sources by status code, then name, with key metrics."""
    return analysis.status_board(_status_of(_tables(spark, root, warehouse)))


def triage_queue(spark: SparkSession, root: str, by_priority: bool = False, warehouse: str | None = None) -> DataFrame:
    """Active sources in triage order."""
    return analysis.triage_queue(_status_of(_tables(spark, root, warehouse)), by_priority)


def status_display(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Status rows with readable labels and rates at three places."""
    return analysis.status_display(_status_of(_tables(spark, root, warehouse)))


def status_kpis(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Headline counts over the status mart."""
    return analysis.status_kpis(_status_of(_tables(spark, root, warehouse)))


def recent_quality(
    spark: SparkSession, root: str, as_of_date=DEFAULT_WINDOW_END, days: int = 60, warehouse: str | None = None
) -> DataFrame:
    """Daily quality rows of all sources from the recent window."""
    return analysis.recent_quality(_recent_of(_tables(spark, root, warehouse), as_of_date, days), as_of_date, days)


def latest_snapshot(
    spark: SparkSession, root: str, as_of_date=DEFAULT_WINDOW_END, days: int = 60, warehouse: str | None = None
) -> DataFrame:
    """Newest quality row per source within the recent window."""
    return analysis.latest_snapshot(_recent_of(_tables(spark, root, warehouse), as_of_date, days), as_of_date, days)


def reporting_sources(
    spark: SparkSession, root: str, as_of_date=DEFAULT_WINDOW_END, days: int = 60, warehouse: str | None = None
) -> DataFrame:
    """Sorted names of sources that reported within the recent window."""
    return analysis.reporting_sources(_daily_of(_tables(spark, root, warehouse)), as_of_date, days)


def metric_trend(
    spark: SparkSession,
    root: str,
    source_name: str | None = None,
    metric: str = "completeness_rate",
    as_of_date=DEFAULT_WINDOW_END,
    days: int = 60,
    warehouse: str | None = None,
) -> DataFrame:
    """Daily series of one metric for one source (default: the lowest source id) in the window."""
    t = _tables(spark, root, warehouse)
    if source_name is None:
        return analysis.trend(_recent_of(t, as_of_date, days, _first_source_name(t)), metric, as_of_date, days)
    names = spark.createDataFrame([(source_name,)], "source_name string")
    return analysis.metric_trend(_recent_of(t, as_of_date, days, names), source_name, metric, as_of_date, days)


def source_history(
    spark: SparkSession, root: str, source_name: str | None = None, limit: int = 14, warehouse: str | None = None
) -> DataFrame:
    """The newest daily quality rows of one source (default: the lowest source id)."""
    t = _tables(spark, root, warehouse)
    if source_name is None:
        return analysis.newest_days(_daily_of_sources(t, measured_batches(t), _first_source_name(t)), limit)
    names = spark.createDataFrame([(source_name,)], "source_name string")
    return analysis.source_history(_daily_of_sources(t, measured_batches(t), names), source_name, limit)


def metric_series(
    spark: SparkSession, root: str, metric: str = "completeness_rate", warehouse: str | None = None
) -> DataFrame:
    """Long-format series of one metric for all sources, labelled by source name."""
    return analysis.metric_series(_daily_of(_tables(spark, root, warehouse)), metric)


def recent_incidents(
    spark: SparkSession, root: str, limit: int = 200, status: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """The most recently opened stored incidents, optionally filtered by status after the cut."""
    return analysis.recent_incidents(_summary_of(_tables(spark, root, warehouse)), limit, status)


def open_incident_queue(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Unresolved stored incidents, critical first, newest first."""
    return analysis.open_incident_queue(_summary_of(_tables(spark, root, warehouse)))


def open_incident_count(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Number of unresolved stored incidents with a colour band."""
    return analysis.open_incident_count(_tables(spark, root, warehouse).incident_state)


def batch_audit(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Current delivery of every batch key, any format, with drift, row count and job outcome.

    With a ``warehouse``, the batches that it holds, with the counts and outcomes noted there.
    """
    t = _tables(spark, root, warehouse)
    if warehouse:
        wh = Warehouse(spark, warehouse)
        jobs = wh.read("jobs").select(*BATCH_KEY, F.col("status").alias("job_status"), "error_message")
        stored = wh.read("batches")
        return analysis.batch_audit(
            stored.drop("row_count").join(jobs, BATCH_KEY, "left"), stored.select("batch_id", "row_count"), t.feed_sources
        )
    deliveries = current_batches(t.batch_manifests, None)
    parquet_rows = t.batch_records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("parquet_rows"))
    line_rows = (
        non_blank(t.record_drops)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("line_rows"))
    )
    chosen = deliveries.join(parquet_rows, "batch_id", "left").join(line_rows, "batch_id", "left")
    counts = chosen.select(
        "batch_id",
        F.when(F.col("file_format") == "jsonl", F.col("line_rows")).otherwise(F.col("parquet_rows")).alias("row_count"),
    )
    return analysis.batch_audit(deliveries, counts, t.feed_sources)


# ---- ad hoc SQL ----------------------------------------------------------------

# Playbook question: which sources hold unresolved incidents of a given severity?
DEFAULT_ANALYST_SQL = """
SELECT source_name, owner_team, count(*) AS unresolved, min(opened_at) AS oldest_opened_at
FROM mart_incident_summary
WHERE status IN ('open', 'acknowledged') AND severity = :severity
GROUP BY source_name, owner_team
"""


def register_views(spark: SparkSession, root: str, warehouse: str | None = None) -> None:
    """Expose the tables and the three marts as temporary views under their names."""
    t = _tables(spark, root, warehouse)
    t.register_views()
    _status_of(t).createOrReplaceTempView("mart_source_status")
    _daily_of(t).createOrReplaceTempView("mart_daily_quality")
    _summary_of(t).createOrReplaceTempView("mart_incident_summary")


def sql_query(
    spark: SparkSession,
    root: str,
    query: str = DEFAULT_ANALYST_SQL,
    args: dict | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run an analyst's SQL with named parameters (``:name``) over the tables and marts.

    With a ``warehouse``, its ``metrics``, ``batches``, ``jobs``, current ``records`` and ``redelivery_failures`` are tables too.
    """
    register_views(spark, root, warehouse)
    if args is None and query is DEFAULT_ANALYST_SQL:
        args = {"severity": "critical"}
    return spark.sql(query, args=args or {})
