"""Structured Streaming versions of ingestion and batch metrics.

Manifests and records arrive as files. Nothing is dropped for arriving late
(there is no watermark), because a source may redeliver any batch. No query
keeps state in memory for that: what arrives is stored, and each micro-batch
measures the deliveries it touched again from their stored records.

* ``ingest_records`` stores arriving records partitioned by batch_date and
  quarantines records of unknown deliveries, through exactly-once file sinks.
* ``maintain_batch_metrics`` appends arriving manifests and records, and the
  new counters of each touched delivery. Metrics, incidents and the status
  board are read from the current deliveries and their newest counters, so a
  metric that stops breaching withdraws its incident on the next read.

Every query keeps its progress in a checkpoint folder under ``state``;
running again with the same ``state`` resumes where the last run stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.incidents import build_incidents
from feedlens.operators.marts import mart_source_status
from feedlens.operators.metrics import calculate_metrics, record_counters
from feedlens.plans.common import records_of
from feedlens.plans.storage import Warehouse
from feedlens.schemas import DEFAULT_AS_OF, INPUT_SCHEMAS, MEASURED_COLUMNS, METRICS_TABLE_COLUMNS
from feedlens.session import prepare, scratch_path
from feedlens.sources.deliveries import current_batches
from feedlens.sources.tables import as_declared, read_table, table_path

#: The measured part of arriving records, with the number of the micro-batch that brought them.
ARRIVED = (
    "batch_id bigint, external_record_id string, event_ts timestamp, customer_id string, amount double, "
    "status string, epoch bigint"
)
#: Record ids that a task compares at a time, about.
IDS_PER_TASK = 1_000_000
COUNTERS = (
    "batch_id bigint, n bigint, missing_critical bigint, missing_measured bigint, id_values bigint, "
    "distinct_ids bigint, newest_event timestamp"
)


def stream_path(root: str, name: str) -> str:
    """Stream source path of an input table: a glob, so a single-file table streams too."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table as a file stream, with its declared types."""
    reader = spark.readStream.schema(spark.read.parquet(table_path(root, name)).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_declared(reader.parquet(stream_path(root, name)), name)


def _stored_record_columns(records: DataFrame) -> DataFrame:
    amount = F.when(F.isnan("amount"), F.lit(None)).otherwise(F.col("amount")).cast("decimal(12,2)")
    return records.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        "external_record_id",
        F.col("event_ts").cast("timestamp").alias("event_ts"),
        "customer_id",
        amount.alias("amount"),
        "status",
        "payload",
    )


def ingest_records(
    spark: SparkSession, root: str, state: str, *, max_files_per_trigger: int | None = None
) -> tuple[str, str]:
    """Store arriving records by batch_date; quarantine records whose delivery is unknown.

    Runs until the available input is consumed. Returns the stored and the
    quarantine folder; both are exactly-once file sinks.
    """
    prepare(spark)
    state = state.rstrip("/")
    records = read_stream(spark, root, "batch_records", max_files_per_trigger)
    known = read_table(spark, root, "batch_manifests").select("batch_id").distinct()
    stored_path, quarantine_path = f"{state}/records", f"{state}/quarantine"
    stored = (
        _stored_record_columns(records.join(known, "batch_id", "left_semi"))
        # Gives each date few files, and each task a part of limited size to sort by date, however much arrives at once.
        .hint("rebalance", "batch_date")
        .writeStream.format("parquet")
        .partitionBy("batch_date")
        .option("path", stored_path)
        .option("checkpointLocation", f"{state}/_checkpoints/records")
        .trigger(availableNow=True)
        .start()
    )
    quarantined = (
        records.join(known, "batch_id", "left_anti")
        .writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{state}/_checkpoints/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    stored.awaitTermination()
    quarantined.awaitTermination()
    return stored_path, quarantine_path


def read_ingested(spark: SparkSession, stored_path: str) -> DataFrame:
    stored = spark.read.parquet(stored_path)
    return stored.select(
        "batch_id", "source_id", F.col("batch_date").cast("date").alias("batch_date"),
        "external_record_id", "event_ts", "customer_id", "amount", "status", "payload",
    )


def count_arrivals(wh: Warehouse, arrived: DataFrame, epoch: int) -> None:
    """Store a micro-batch's records and count every delivery they belong to anew.

    A micro-batch that runs again after a stop finds its records stored under
    its number ``epoch`` and does not store them twice.
    """
    own = F.col("epoch") == epoch
    if wh.appended("stream_records", ARRIVED).where(own).isEmpty():
        wh.append("stream_records", arrived.withColumn("epoch", F.lit(epoch).cast("bigint")))
    records = wh.appended("stream_records", ARRIVED)
    # Kept while in use: once its size is known, the join need not gather each delivery's records in one task.
    touched = records.where(own).select("batch_id").distinct().persist()
    chosen = records_of(records, touched)
    wh.append("stream_counters", record_counters(chosen, id_parts=chosen.count() // IDS_PER_TASK + 1))
    touched.unpersist()


def maintain_batch_metrics(
    spark: SparkSession, root: str, state: str, *, max_files_per_trigger: int | None = None
) -> Warehouse:
    """Consume the available manifests and records, updating the per-batch results under ``state``."""
    wh = Warehouse(prepare(spark), state)
    checkpoints = f"{wh.root}/_checkpoints"
    manifests = read_stream(spark, root, "batch_manifests", max_files_per_trigger)
    records = read_stream(spark, root, "batch_records", max_files_per_trigger).select("batch_id", *MEASURED_COLUMNS)
    queries = [
        # Repeated manifest rows are copies, so a micro-batch may be stored twice.
        manifests.writeStream.foreachBatch(lambda arrived, _: wh.append("stream_manifests", arrived))
        .option("checkpointLocation", f"{checkpoints}/manifests")
        .trigger(availableNow=True)
        .start(),
        records.writeStream.foreachBatch(lambda arrived, epoch: count_arrivals(wh, arrived, epoch))
        .option("checkpointLocation", f"{checkpoints}/records")
        .trigger(availableNow=True)
        .start(),
    ]
    for query in queries:
        query.awaitTermination()
    return wh


def streamed_metrics(wh: Warehouse, sources: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Quality metrics of every current delivery from the stream-maintained results."""
    deliveries = current_batches(wh.appended("stream_manifests", INPUT_SCHEMAS["batch_manifests"]))
    return calculate_metrics(deliveries, wh.newest("stream_counters", COUNTERS, "batch_id"), sources, as_of)


# ---- jobs over the tables under ``root`` -------------------------------------------


def stream_record_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingest the record stream into storage partitioned by batch_date; returns the stored records."""
    state = state or scratch_path(spark, "stream-ingest")
    stored_path, _ = ingest_records(spark, root, state)
    return read_ingested(spark, stored_path)


def stream_batch_metrics(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per-batch metrics kept current from the manifest and record streams."""
    wh = maintain_batch_metrics(spark, root, state or scratch_path(spark, "stream-metrics"))
    metrics = streamed_metrics(wh, read_table(spark, root, "feed_sources"))
    return metrics.select(*[c for c in METRICS_TABLE_COLUMNS if c != "calculated_at"])


def stream_incidents(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Incidents of the streamed metrics: one per batch and breached metric, always for the latest values."""
    wh = maintain_batch_metrics(spark, root, state or scratch_path(spark, "stream-metrics"))
    sources = read_table(spark, root, "feed_sources")
    raised = build_incidents(streamed_metrics(wh, sources), sources)
    return raised.select("source_id", "batch_date", "metric_name", "metric_value", "threshold_value", "severity")


def stream_source_status(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The status board over the streamed metrics and the stored incidents."""
    wh = maintain_batch_metrics(spark, root, state or scratch_path(spark, "stream-metrics"))
    sources = read_table(spark, root, "feed_sources")
    return mart_source_status(sources, streamed_metrics(wh, sources), read_table(spark, root, "incident_state"))
