"""Keyed merges of the stored tables: pure ``(existing, incoming) -> merged`` DataFrame functions.

Each merge is an anti join plus a union, or a full outer join with a
per-column rule; all are shuffles on the table key with no driver loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.ranking import with_position
from feedlens.schemas import BATCH_KEY, DEFAULT_AS_OF, INCIDENT_COLUMNS

INCIDENT_KEY = [*BATCH_KEY, "metric_name"]
SOURCE_ATTRIBUTES = ("source_type", "domain", "owner_team", "expected_daily_records", "freshness_sla_minutes")
SOURCE_COLUMNS = (
    "source_id",
    "source_name",
    "source_type",
    "domain",
    "owner_team",
    "expected_daily_records",
    "freshness_sla_minutes",
    "is_active",
    "created_at",
)


def reject_repeated_keys(df: DataFrame, key: list[str], what: str) -> None:
    """Raise ``ValueError`` when ``df`` holds a key more than once (shows a few examples)."""
    repeated = df.groupBy(*key).count().where(F.col("count") > 1)
    examples = repeated.limit(5).collect()
    if examples:
        shown = "; ".join(", ".join(f"{k}={row[k]}" for k in key) for row in examples)
        raise ValueError(f"{what} holds repeated keys ({', '.join(key)}): {shown}")


def replace_by_key(existing: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``incoming`` replace the rows of ``existing`` with the same key; other rows stay."""
    kept = existing.join(incoming.select(*key), key, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def upsert_sources(existing: DataFrame, updates: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge registry updates by exact source_name; the latest update per name applies.

    A matched source takes the new attributes, becomes active and keeps its id
    and creation time. A new name gets an id above every existing id (in
    name order) and ``created_at = as_of``. Unmatched sources stay as they are.
    """
    latest = updates.groupBy("source_name").agg(
        F.max(F.struct("updated_at", "update_id", *SOURCE_ATTRIBUTES)).alias("_u")
    )
    latest = latest.select("source_name", *[F.col(f"_u.{c}").alias(c) for c in SOURCE_ATTRIBUTES])
    current = existing.select(*SOURCE_COLUMNS)
    matched = current.join(latest.select("source_name", *[F.col(c).alias(f"_new_{c}") for c in SOURCE_ATTRIBUTES]), "source_name", "left")
    hit = F.col("_new_source_type").isNotNull()
    merged = matched.select(
        "source_id",
        "source_name",
        *[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in SOURCE_ATTRIBUTES],
        F.when(hit, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"),
        "created_at",
    )
    fresh = latest.join(current.select("source_name"), "source_name", "left_anti")
    top = existing.agg(F.coalesce(F.max("source_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = with_position(fresh, [F.col("source_name")], "_n")
    added = numbered.select(
        (F.lit(int(top)) + F.col("_n")).cast("bigint").alias("source_id"),
        "source_name",
        *SOURCE_ATTRIBUTES,
        F.lit(True).alias("is_active"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )
    return merged.unionByName(added).select(
        F.col("source_id").cast("bigint").alias("source_id"),
        *SOURCE_COLUMNS[1:],
    )


def job_rows(batches_with_counts: DataFrame) -> DataFrame:
    """One ingestion-job row per batch: started 06:00 UTC the next day, finished on receipt."""
    started = F.date_add("batch_date", 1).cast("timestamp") + F.expr("INTERVAL 6 HOURS")
    return batches_with_counts.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        started.alias("started_at"),
        F.col("received_at").alias("finished_at"),
        F.col("job_status").alias("status"),
        "error_message",
        F.col("n").cast("bigint").alias("inserted_records"),
    )


def batch_rows(batches_with_counts: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One stored batch row per key: the current delivery, its declared schema and its record count."""
    return batches_with_counts.select(
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "received_at",
        "schema_version",
        "schema_hash",
        "expected_schema_hash",
        F.col("n").cast("bigint").alias("row_count"),
        F.lit(as_of).cast("timestamp").alias("created_at"),
    )


def incident_id(key_columns=INCIDENT_KEY) -> F.Column:
    """Stable id of a new incident: the md5 of its natural key."""
    parts = [F.date_format(F.col(c), "yyyy-MM-dd") if c == "batch_date" else F.col(c).cast("string") for c in key_columns]
    return F.md5(F.concat_ws("|", *parts))


def merge_incidents(existing: DataFrame, incoming: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Merge newly raised incidents into stored ones, keeping their workflow.

    New keys are inserted open with ``opened_at = as_of``. A stored incident
    raised again takes the new value, threshold, severity, title and details;
    a resolved one reopens (``resolved_at`` kept), open and acknowledged ones
    keep their status. Stored incidents not raised again are left untouched.
    """
    new = incoming.select(
        *INCIDENT_KEY,
        *[F.col(c).alias(f"_new_{c}") for c in ("metric_value", "threshold_value", "severity", "title", "details")],
    )
    old = existing.select(*INCIDENT_COLUMNS).withColumn("_stored", F.lit(True))
    both = old.join(new, INCIDENT_KEY, "full_outer")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    raised = F.col("_new_severity").isNotNull()

    def pick(column: str) -> F.Column:
        return F.when(raised, F.col(f"_new_{column}")).otherwise(F.col(column))

    status = (
        F.when(~stored, F.lit("open"))
        .when(raised & (F.col("status") == "resolved"), F.lit("open"))
        .otherwise(F.col("status"))
    )
    return both.select(
        F.when(stored, F.col("incident_id")).otherwise(incident_id()).alias("incident_id"),
        F.col("source_id").cast("bigint").alias("source_id"),
        "batch_date",
        "metric_name",
        pick("metric_value").cast("double").alias("metric_value"),
        pick("threshold_value").cast("double").alias("threshold_value"),
        pick("severity").alias("severity"),
        status.alias("status"),
        pick("title").alias("title"),
        pick("details").alias("details"),
        F.when(stored, F.col("opened_at")).otherwise(F.lit(as_of).cast("timestamp")).alias("opened_at"),
        F.col("resolved_at").cast("timestamp").alias("resolved_at"),
    )
