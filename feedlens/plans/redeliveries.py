"""What redeliveries changed: metrics, incidents and records against the batch they replace.

A redelivery is a delivery of JSON lines, sent whole (``record_drops``) or
line by line (``resend_lines``), in which every line is valid. Of several for
one batch key, the one received last counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.incidents import breaches, build_incidents
from feedlens.operators.metrics import calculate_metrics, record_counters
from feedlens.plans.common import metrics_of, parquet_batches, parquet_records, records_of
from feedlens.plans.merges import INCIDENT_KEY, merge_incidents, replace_by_key
from feedlens.schemas import BATCH_KEY, INCIDENT_COLUMNS, METRIC_COLUMNS, RECORD_INPUT_COLUMNS, UNRESOLVED
from feedlens.session import materialize, prepare
from feedlens.sources.deliveries import current_batches, latest_per_key
from feedlens.sources.lines import coerce_lines, line_failures, parse_lines
from feedlens.sources.resends import first_arrivals, mark_announced, resend_progress
from feedlens.sources.tables import FeedTables

DELIVERY_COLUMNS = ("batch_id", *BATCH_KEY, "received_at", "schema_hash", "expected_schema_hash", "job_status")
LINE_COLUMNS = ("batch_id", "line_no", "line")


def line_deliveries(t: FeedTables, whole: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deliveries of JSON lines, those in ``whole`` and every complete resend, and their lines."""
    first = first_arrivals(mark_announced(t.resend_lines, t.resend_manifests).where("announced"))
    resent = resend_progress(t.resend_manifests, first).where("complete")
    deliveries = whole.select(*DELIVERY_COLUMNS).unionByName(resent.select(*DELIVERY_COLUMNS))
    return deliveries, t.record_drops.select(*LINE_COLUMNS).unionByName(first.select(*LINE_COLUMNS))


def valid_deliveries(deliveries: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The deliveries in which every line is valid, and the parsed lines of all."""
    parsed = parse_lines(lines.join(deliveries.select("batch_id"), "batch_id", "left_semi"))
    return deliveries.join(line_failures(parsed).select("batch_id"), "batch_id", "left_anti"), parsed


def accepted_redeliveries(t: FeedTables) -> tuple[DataFrame, DataFrame]:
    """The redelivery that counts for each batch key of a registered source, and the records of all of them."""
    deliveries, lines = line_deliveries(t, current_batches(t.batch_manifests, "jsonl"))
    valid, parsed = valid_deliveries(deliveries.join(t.feed_sources.select("source_id"), "source_id", "left_semi"), lines)
    # One row per delivery; every use below would otherwise check all lines again.
    accepted = materialize(latest_per_key(valid, DELIVERY_COLUMNS), "accepted-redeliveries")
    records = coerce_lines(parsed).join(accepted.select("batch_id", *BATCH_KEY), "batch_id")
    return accepted, records.select(*RECORD_INPUT_COLUMNS)


def metric_values(metrics: DataFrame, name: str) -> DataFrame:
    """Seven rows per metrics row: ``metric_name`` and its value as ``name``; a drift flag reads 1.0 or 0.0."""
    pairs = [F.struct(F.lit(m).alias("metric_name"), F.col(m).cast("double").alias(name)) for m in METRIC_COLUMNS]
    return metrics.select(*BATCH_KEY, F.inline(F.array(*pairs)))


def incident_effects(stored: DataFrame, raised: DataFrame) -> DataFrame:
    """What merging ``raised`` does to each stored or raised incident: 'opened', 'changed' or 'none'."""
    values = [c for c in INCIDENT_COLUMNS if c not in INCIDENT_KEY]
    before = stored.select(*INCIDENT_KEY, F.struct(*values).alias("_before"))
    after = merge_incidents(stored, raised).select(*INCIDENT_KEY, F.struct(*values).alias("_after"))
    same = F.col("_before").eqNullSafe(F.col("_after"))
    effect = F.when(F.col("_before").isNull(), "opened").when(same, "none").otherwise("changed")
    return after.join(before, INCIDENT_KEY, "left").select(*INCIDENT_KEY, effect.alias("incident_effect"))


def redelivery_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each metric before and after a redelivery, its severity now, and what that does to the stored incident."""
    t = FeedTables(prepare(spark), root)
    accepted, records = accepted_redeliveries(t)
    after = materialize(calculate_metrics(accepted, record_counters(records), t.feed_sources), "redelivery-metrics")
    replaced = parquet_batches(t).join(accepted, BATCH_KEY, "left_semi")
    before = metric_values(metrics_of(t, batches=replaced), "value_before")
    severities = breaches(after).select(*INCIDENT_KEY, "severity")
    stored = t.incident_state.join(accepted, BATCH_KEY, "left_semi")
    effects = incident_effects(stored, build_incidents(after, t.feed_sources))
    rows = metric_values(after, "value_after").join(accepted.select("batch_id", *BATCH_KEY), BATCH_KEY)
    for part in (before, severities, effects):
        rows = rows.join(part, INCIDENT_KEY, "left")
    return rows.select(
        *BATCH_KEY, "batch_id", "metric_name", "value_before", "value_after", "severity",
        F.coalesce("incident_effect", F.lit("none")).alias("incident_effect"),
    )


def recovered_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Unresolved incidents whose batch, as measured now, no longer breaches the metric."""
    t = FeedTables(prepare(spark), root)
    unresolved = t.incident_state.where(F.col("status").isin(*UNRESOLVED))
    accepted, records = accepted_redeliveries(t)
    redelivered = calculate_metrics(accepted, record_counters(records), t.feed_sources)
    suspects = parquet_batches(t).join(unresolved, BATCH_KEY, "left_semi")
    current = materialize(replace_by_key(metrics_of(t, batches=suspects), redelivered, BATCH_KEY), "current-metrics")
    fine = metric_values(current, "current_value").join(breaches(current), INCIDENT_KEY, "left_anti")
    return unresolved.join(fine, INCIDENT_KEY).select(
        "incident_id", *INCIDENT_KEY, "severity", "status", F.col("metric_value").alias("stored_value"), "current_value"
    )


def redelivery_record_diff(spark: SparkSession, root: str) -> DataFrame:
    """Records that a redelivery added, removed, changed and kept, matched by their id.

    An id is changed if its distinct values (time, customer, amount, status)
    differ. Records without an id are only counted.
    """
    t = FeedTables(prepare(spark), root)
    accepted, new = accepted_redeliveries(t)
    replaced = parquet_batches(t).join(accepted, BATCH_KEY, "left_semi").select("batch_id", *BATCH_KEY)
    old = records_of(parquet_records(t), replaced).drop(*BATCH_KEY).join(replaced, "batch_id")
    amount = F.when(~F.isnan("amount"), F.col("amount")).try_cast("decimal(38,2)")

    def side(records: DataFrame, amount: F.Column, before: int) -> DataFrame:
        return records.select(
            *BATCH_KEY, "external_record_id", "event_ts", "customer_id", amount.alias("amount"), "status",
            F.lit(before).alias("before"), F.lit(1 - before).alias("after"),
        )

    rows = side(old, amount, 1).unionByName(side(new, F.col("amount").cast("decimal(38,2)"), 0))
    counts = [F.sum("before").alias("before"), F.sum("after").alias("after")]
    versions = rows.groupBy(*BATCH_KEY, "external_record_id", "event_ts", "customer_id", "amount", "status").agg(*counts)
    in_both = (F.col("before") > 0) & (F.col("after") > 0)
    ids = versions.groupBy(*BATCH_KEY, "external_record_id").agg(F.bool_and(in_both).alias("same"), *counts)
    known = F.col("external_record_id").isNotNull()
    diff = ids.groupBy(*BATCH_KEY).agg(
        F.count_if(known & (F.col("before") == 0)).alias("added"),
        F.count_if(known & (F.col("after") == 0)).alias("removed"),
        F.count_if(known & in_both & ~F.col("same")).alias("changed"),
        F.count_if(known & F.col("same")).alias("unchanged"),
        F.sum(F.when(~known, F.col("before"))).alias("unidentified_before"),
        F.sum(F.when(~known, F.col("after"))).alias("unidentified_after"),
    )
    # A batch that was empty before and after has no records to compare, but is a redelivery too.
    return accepted.select(*BATCH_KEY).join(diff, BATCH_KEY, "left").na.fill(0)
