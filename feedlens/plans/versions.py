"""Records across deliveries: the history of each, and the newest trustworthy version of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.incidents import build_incidents
from feedlens.operators.metrics import calculate_metrics, record_counters
from feedlens.plans.common import metrics_of, parquet_batches, parquet_records
from feedlens.plans.redeliveries import DELIVERY_COLUMNS, accepted_redeliveries, line_deliveries, valid_deliveries
from feedlens.plans.storage import Warehouse
from feedlens.schemas import BATCH_KEY, MEASURED_COLUMNS
from feedlens.session import materialize, prepare
from feedlens.sources.lines import coerce_lines
from feedlens.sources.tables import FeedTables

RECORD_VALUES = ("batch_id", *MEASURED_COLUMNS, "payload")


def typed_records(t: FeedTables) -> DataFrame:
    """Records of parquet deliveries with amounts at two decimals, as records of JSON lines have them."""
    amount = F.when(~F.isnan("amount"), F.col("amount")).cast("decimal(12,2)")
    return parquet_records(t).withColumn("amount", amount).select(*RECORD_VALUES)


def record_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every record with the span in which it was current.

    Each delivery of a batch replaces all records of the one before. A version
    is what successive deliveries hold in equally many ``copies``: from the
    receipt of the first until that of the next without it (NULL if there is
    none). The copies that are valid at a time are the batch as it was then.
    Payloads are not compared.
    """
    t = FeedTables(prepare(spark), root)
    manifests = t.batch_manifests.dropDuplicates(["batch_id"])
    whole = manifests.where("file_format = 'parquet'").select("batch_id", *BATCH_KEY, "received_at", F.lit(False).alias("lines"))
    valid, parsed = valid_deliveries(*line_deliveries(t, manifests.where("file_format = 'jsonl'")))
    deliveries = whole.unionByName(valid.select("batch_id", *BATCH_KEY, "received_at", F.lit(True).alias("lines")))
    received = Window.partitionBy(*BATCH_KEY).orderBy("received_at", "batch_id")
    place, until = F.row_number().over(received), F.lead("received_at").over(received)
    deliveries = materialize(deliveries.select("*", place.alias("place"), until.alias("until")), "deliveries")

    content = [*BATCH_KEY, *MEASURED_COLUMNS]
    records = typed_records(t).withColumn("lines", F.lit(False))
    records = records.unionByName(coerce_lines(parsed).select(*RECORD_VALUES, F.lit(True).alias("lines")))
    held = records.join(deliveries, ["batch_id", "lines"]).groupBy(*content, "place", "received_at", "until")
    held = held.agg(F.count(F.lit(1)).alias("copies"))
    # Places of successive deliveries grow as fast as the row numbers, so their difference names the run.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*content, "copies").orderBy("place"))
    runs = held.withColumn("run", run).groupBy(*content, "copies", "run")
    versions = runs.agg(F.min("received_at").alias("valid_from"), F.max_by("until", "place").alias("valid_to"))
    return versions.drop("run")


def release_records(spark: SparkSession, root: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """The newest version of each record from batches without a critical breach.

    The warehouse gets them as ``released_records``. Records of other batches,
    and those without an id, go to ``quarantined_records`` with the ``reason``.
    """
    t = FeedTables(prepare(spark), root)
    wh = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    accepted, lines = accepted_redeliveries(t)
    # Measured, released and quarantined: parse the lines once.
    lines = materialize(lines, "redelivered-records")
    first = parquet_batches(t).join(accepted, BATCH_KEY, "left_anti")
    first = first.join(t.feed_sources, "source_id", "left_semi").select(*DELIVERY_COLUMNS)
    metrics = metrics_of(t, batches=first).unionByName(calculate_metrics(accepted, record_counters(lines), t.feed_sources))
    critical = build_incidents(metrics, t.feed_sources).where("severity = 'critical'")
    breached = critical.groupBy(*BATCH_KEY).agg(F.concat_ws(", ", F.sort_array(F.collect_set("metric_name"))).alias("breached"))
    batches = first.unionByName(accepted.select(*DELIVERY_COLUMNS)).join(breached, BATCH_KEY, "left")
    batches = materialize(batches.select("batch_id", *BATCH_KEY, "received_at", "breached"), "judged-batches")

    records = typed_records(t).unionByName(lines.select(*RECORD_VALUES)).join(batches, "batch_id")
    reason = F.when(F.col("breached").isNotNull(), F.concat(F.lit("critical breach of "), "breached")).when(
        F.col("external_record_id").isNull(), "no record id"
    )
    records = records.withColumn("reason", reason)
    wh.write("quarantined_records", records.where("reason IS NOT NULL").drop("breached"))

    values = ("event_ts", "amount", "customer_id", "status", "payload")
    newest = F.max(F.struct("received_at", "batch_id", *values, "batch_date")).alias("newest")
    released = records.where("reason IS NULL").groupBy("source_id", "external_record_id").agg(newest)
    columns = ("batch_date", "event_ts", "customer_id", "amount", "status", "payload")
    return wh.write("released_records", released.select("source_id", "external_record_id", *[f"newest.{c}" for c in columns]))
