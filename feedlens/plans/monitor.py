"""The daily monitoring run and the jobs that store or merge tables.

One run handles every chosen batch at once: validate all records, then store
records, jobs, batches, metrics and incidents, each as one set-based write.
Every write is keyed by the batch key (or the delivery), so running again,
or restarting after a crash at any step, converges to the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.incidents import Thresholds, build_incidents
from feedlens.operators.marts import mart_daily_quality, mart_incident_summary, mart_source_status
from feedlens.operators.metrics import batches_with_counters, metrics_from_counted, record_counters
from feedlens.operators.validation import record_failures
from feedlens.plans.common import metrics_of, records_of
from feedlens.plans.merges import (
    INCIDENT_KEY,
    batch_rows,
    job_rows,
    merge_incidents,
    reject_repeated_keys,
    replace_by_key,
    upsert_sources as merge_sources,
)
from feedlens.plans.storage import RECORDS_VERSION, Warehouse
from feedlens.schemas import BATCH_KEY, DEFAULT_AS_OF, INCIDENT_COLUMNS, RECORD_INPUT_COLUMNS, RECORD_TABLE_SCHEMA
from feedlens.session import materialize, prepare
from feedlens.sources.deliveries import current_batches
from feedlens.sources.lines import coerce_lines, line_failures, parse_lines
from feedlens.sources.tables import FeedTables

DEFAULT_START = dt.date(2026, 5, 1)
REDELIVERY_AS_OF = dt.datetime(2026, 7, 11, 0, 0, 0)


class ValidationError(ValueError):
    """Records break the contract; nothing was written."""


@dataclass
class RunResult:
    metrics: DataFrame  # stored metrics after the run
    stats: DataFrame  # one row: jobs, records, metrics, incidents


def _warehouse(spark: SparkSession, warehouse: Warehouse | str | None) -> Warehouse:
    return warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)


def _existing(wh: Warehouse, table: str, seed: DataFrame) -> DataFrame:
    return wh.read(table) if wh.has(table) else seed


def upsert_by_batch(wh: Warehouse, table: str, incoming: DataFrame) -> None:
    """Replace the incoming batch keys of a date-partitioned table; only the dates they touch are rewritten."""
    merged = replace_by_key(wh.existing_dates(table, incoming), incoming, BATCH_KEY) if wh.has(table) else incoming
    wh.write_dates(table, merged)


def merge_incidents_by_date(wh: Warehouse, seed: DataFrame, raised: DataFrame, as_of: dt.datetime) -> None:
    """Merge raised incidents into the stored ones, rewriting only the dates they touch.

    The first merge starts from ``seed``, the incidents stored by earlier
    runs, and writes all of their dates.
    """
    stored = wh.existing_dates("incidents", raised) if wh.has("incidents") else seed
    wh.write_dates("incidents", merge_incidents(stored, raised, as_of))


def validate_before_write(records: DataFrame, wh: Warehouse, examples: int = 20) -> None:
    """Check every chosen record before anything is stored.

    On failure, all findings go to the ``record_failures`` table, and the error
    names the first ``examples`` of them.
    """
    columns, expected = set(records.columns), set(RECORD_INPUT_COLUMNS)
    problems = [f"unexpected column: {c}" for c in sorted(columns - expected)]
    problems += [f"missing column: {c}" for c in sorted(expected - columns)]
    found = record_failures(records) if "payload" in columns else None
    if found is not None and found.limit(1).collect():
        stored = wh.write("record_failures", found)
        problems += [f"batch {r.batch_id} ({r.source_id}, {r.batch_date}): {r.check}" for r in stored.head(examples)]
    if problems:
        raise ValidationError("records break the contract; no batch was stored: " + "; ".join(problems))


def store_batches(
    t: FeedTables,
    wh: Warehouse,
    batches: DataFrame,
    records: DataFrame,
    *,
    as_of: dt.datetime = DEFAULT_AS_OF,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Store chosen deliveries with their records, measure them and merge their incidents.

    ``batches`` holds one manifest row per batch key, ``records`` the records
    of those deliveries. Returns the run's statistics (one row).
    """
    spark = t.spark
    sources = _existing(wh, "sources", t.feed_sources)
    # Records are read once, to store them; no table refers to them yet. What was stored is then measured.
    stored = wh.append_records(records)
    version = F.lit(stored).alias(RECORDS_VERSION)
    # Per-delivery counters are small (one row per batch) and feed four writes.
    counters = record_counters(wh.of_write("records", RECORD_TABLE_SCHEMA, stored))
    counted = materialize(batches_with_counters(batches, counters), "run-batches")

    jobs_in = job_rows(counted)
    upsert_by_batch(wh, "jobs", jobs_in)
    upsert_by_batch(wh, "batches", batch_rows(counted, as_of).select("*", version))

    metrics_in = metrics_from_counted(counted, sources, as_of)
    reject_repeated_keys(metrics_in, BATCH_KEY, "incoming metrics")
    upsert_by_batch(wh, "metrics", metrics_in)
    run_metrics = wh.read("metrics").join(counted.select(*BATCH_KEY), BATCH_KEY, "left_semi")

    raised = materialize(build_incidents(run_metrics, sources, thresholds), "raised-incidents")
    merge_incidents_by_date(wh, t.incident_state.select(*INCIDENT_COLUMNS), raised, as_of)

    tagged = run_metrics.select(F.lit("m").alias("kind"), F.col("total_records")).unionByName(
        raised.select(F.lit("i").alias("kind"), F.lit(None).cast("bigint").alias("total_records"))
    )
    # Both summaries are single rows of counts.
    totals = counted.agg(F.count(F.lit(1)).alias("jobs"), F.coalesce(F.sum("n"), F.lit(0)).alias("records")).first()
    written = tagged.agg(
        F.count_if(F.col("kind") == "m").alias("metrics"),
        F.count_if(F.col("kind") == "i").alias("incidents"),
    ).first()
    return spark.createDataFrame(
        [(int(totals["jobs"]), int(totals["records"]), int(written["metrics"]), int(written["incidents"]))],
        "jobs bigint, records bigint, metrics bigint, incidents bigint",
    )


def run_monitor(
    spark: SparkSession,
    root: str,
    warehouse: Warehouse | str | None = None,
    *,
    start_date: dt.date = DEFAULT_START,
    days: int = 60,
    as_of: dt.datetime = DEFAULT_AS_OF,
    thresholds: Thresholds | None = None,
) -> RunResult:
    """Validate, store and measure every active source's batches in [start_date, start_date + days).

    Fails if ``days < 1`` or no source is active. Safe to re-run: every
    write is keyed by batch key, and incident merges never duplicate.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    thresholds = thresholds or Thresholds()
    active = _existing(wh, "sources", t.feed_sources).where(F.col("is_active")).select("source_id")
    if not active.limit(1).collect():
        raise ValueError("no source is active")
    start = F.lit(str(start_date)).cast("date")
    in_range = (F.col("batch_date") >= start) & (F.col("batch_date") < F.date_add(start, days))
    batches = current_batches(t.batch_manifests.where(in_range)).join(active, "source_id", "left_semi")
    records = records_of(t.batch_records, batches)
    validate_before_write(records, wh)
    stats = store_batches(t, wh, batches, records.select(*RECORD_INPUT_COLUMNS), as_of=as_of, thresholds=thresholds)
    return RunResult(metrics=wh.read("metrics"), stats=stats)


def load_current_batches(
    spark: SparkSession, t: FeedTables, wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF, validate: bool = False
):
    """Store the current parquet delivery of every batch key, whatever its source or date.

    This is the initial load of a warehouse from delivered parquet batches;
    ``validate`` applies the record contract first, as a monitoring run does.
    """
    batches = current_batches(t.batch_manifests)
    records = t.batch_records.join(batches.select("batch_id"), "batch_id", "left_semi").select(*RECORD_INPUT_COLUMNS)
    if validate:
        validate_before_write(records, wh)
    return store_batches(t, wh, batches, records, as_of=as_of)


def apply_redeliveries(
    t: FeedTables,
    wh: Warehouse,
    *,
    as_of: dt.datetime = REDELIVERY_AS_OF,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Apply the latest JSON-line redelivery of every batch key.

    A redelivery with any failing line (including an extra key) is rejected
    whole, and every failure of it is written to the ``redelivery_failures``
    table. An accepted one replaces the stored batch and all records of its
    key, also when it has no lines, and is measured and its incidents merged.
    Returns one report row per redelivery key.
    """
    redeliveries = current_batches(t.batch_manifests, "jsonl")
    lines = t.record_drops.join(redeliveries.select("batch_id"), "batch_id", "left_semi")
    parsed = parse_lines(lines)
    # Failures feed both the outcome per redelivery and the failure report: find them once.
    failures = materialize(line_failures(parsed), "redelivery-failures")
    per_batch_failures = failures.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("line_no").alias("invalid_lines"),
    )
    line_counts = parsed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    report = (
        redeliveries.join(per_batch_failures, "batch_id", "left")
        .join(line_counts, "batch_id", "left")
        .select(
            F.col("source_id").cast("bigint").alias("source_id"),
            "batch_date",
            F.col("batch_id").cast("bigint").alias("batch_id"),
            (F.coalesce(F.col("failures"), F.lit(0)) == 0).alias("accepted"),
            F.coalesce(F.col("invalid_lines"), F.lit(0)).cast("bigint").alias("invalid_lines"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("_lines"),
        )
    )
    report = materialize(report, "redeliveries")
    rejected = report.where(~F.col("accepted")).select("batch_id")
    wh.write("redelivery_failures", failures.join(rejected, "batch_id", "left_semi"))
    accepted = redeliveries.join(report.where("accepted").select("batch_id"), "batch_id", "left_semi")
    coerced = coerce_lines(parsed).join(accepted.select("batch_id", "source_id", "batch_date"), "batch_id")
    records = coerced.select(*RECORD_INPUT_COLUMNS)
    if accepted.limit(1).collect():
        store_batches(t, wh, accepted, records, as_of=as_of, thresholds=thresholds)
    return report.select(
        "source_id",
        "batch_date",
        "batch_id",
        "accepted",
        "invalid_lines",
        F.when(F.col("accepted"), F.col("_lines")).otherwise(F.lit(0)).cast("bigint").alias("total_records"),
    )


# ---- jobs over the tables under ``root`` -------------------------------------------


def monitor_daily_batches(spark: SparkSession, root: str, warehouse: str | None = None, **kwargs) -> DataFrame:
    """Daily monitoring run; returns the stored metrics after the run."""
    return run_monitor(spark, root, warehouse, **kwargs).metrics


def run_stats(spark: SparkSession, root: str, warehouse: str | None = None, **kwargs) -> DataFrame:
    """Counts reported by one monitoring run: jobs, stored records, metric rows and raised incidents."""
    return run_monitor(spark, root, warehouse, **kwargs).stats


def append_records(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append the records of every current parquet delivery to an empty store; returns the stored records."""
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    batches = current_batches(t.batch_manifests)
    records = t.batch_records.join(batches.select("batch_id"), "batch_id", "left_semi").select(*RECORD_INPUT_COLUMNS)
    version = F.lit(wh.append_records(records)).alias(RECORDS_VERSION)
    counted = batches_with_counters(batches, records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")))
    batches_in = batch_rows(counted).select("*", version)
    upsert_by_batch(wh, "batches", batches_in)
    return wh.records()


def upsert_jobs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One job row per batch key from its current parquet delivery; returns the stored jobs."""
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    batches = current_batches(t.batch_manifests)
    counts = t.batch_records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    jobs_in = job_rows(batches_with_counters(batches, counts))
    upsert_by_batch(wh, "jobs", jobs_in)
    return wh.read("jobs")


def upsert_sources(spark: SparkSession, root: str, warehouse: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge registry updates into the registry by name; returns the stored registry."""
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    existing = _existing(wh, "sources", t.feed_sources)
    return wh.write("sources", merge_sources(existing, t.source_updates, as_of))


def upsert_incidents(spark: SparkSession, root: str, warehouse: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge incidents raised on every current batch into the stored incidents."""
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    # Stored, so that the key check and the merge do not measure all records again.
    raised = materialize(build_incidents(metrics_of(t, as_of), t.feed_sources), "raised-incidents")
    reject_repeated_keys(raised, INCIDENT_KEY, "incoming incidents")
    merge_incidents_by_date(wh, t.incident_state.select(*INCIDENT_COLUMNS), raised, as_of)
    return wh.read("incidents")


def replace_batches(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store current parquet batches, then replace them by valid redeliveries; returns the batch table."""
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    load_current_batches(spark, t, wh)
    apply_redeliveries(t, wh)
    return wh.read("batches").select(
        "source_id", "batch_date", "batch_id", "received_at", "schema_version", "schema_hash",
        "expected_schema_hash", "row_count",
    )


def upsert_metrics(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Store metrics of current batches, then merge metrics re-measured from valid redeliveries."""
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    load_current_batches(spark, t, wh)
    apply_redeliveries(t, wh)
    return wh.read("metrics")


def reingest_redeliveries(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Apply JSON-line redeliveries to the stored batches; one report row per redelivery key."""
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    load_current_batches(spark, t, wh)
    return apply_redeliveries(t, wh)


def publish_marts(
    spark: SparkSession, root: str, warehouse: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the three marts as tables (each replaced whole and atomically); returns the status mart.

    They show what the warehouse holds. Tables it does not have yet are taken from ``root``.
    """
    t = FeedTables(prepare(spark), root)
    wh = _warehouse(spark, warehouse)
    written = {name: wh.write(name, df) for name, df in stored_marts(t, wh, as_of).items()}
    return written["mart_source_status"]


def nightly_cycle(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    *,
    start_date: dt.date = DEFAULT_START,
    days: int = 60,
    as_of: dt.datetime = DEFAULT_AS_OF,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """The whole night's work on one warehouse; returns the published status of every active source.

    Merges registry updates, monitors the daily batches of the sources active
    after that, applies redeliveries and publishes the marts. A stage that
    fails ends the cycle, and the marts published before stay in place.
    """
    wh = _warehouse(spark, warehouse)
    upsert_sources(spark, root, wh, as_of)
    run_monitor(spark, root, wh, start_date=start_date, days=days, as_of=as_of, thresholds=thresholds)
    apply_redeliveries(FeedTables(spark, root), wh, as_of=as_of, thresholds=thresholds)
    return publish_marts(spark, root, wh, as_of)


def stored_marts(t: FeedTables, wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The marts over the warehouse's registry, metrics and incidents."""
    sources = _existing(wh, "sources", t.feed_sources)
    incidents = _existing(wh, "incidents", t.incident_state)
    # Metrics that must be measured first feed two marts: compute them once.
    metrics = wh.read("metrics") if wh.has("metrics") else materialize(metrics_of(t, as_of), "mart-metrics")
    return {
        "mart_source_status": mart_source_status(sources, metrics, incidents),
        "mart_daily_quality": mart_daily_quality(metrics, sources),
        "mart_incident_summary": mart_incident_summary(incidents, sources),
    }
