"""Resolving batch keys to deliveries.

A source may deliver the same (source_id, batch_date) more than once, and a
manifest row may arrive twice. The current delivery of a key is the one
received last, ties going to the larger batch_id. Picking it is one
aggregation: ``max`` over a struct that starts with (received_at, batch_id)
compares exactly in that order, combines map-side, and never gathers a key's
deliveries into one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.schemas import BATCH_KEY

MANIFEST_COLUMNS = (
    "batch_id",
    "source_id",
    "batch_date",
    "received_at",
    "schema_version",
    "schema_hash",
    "expected_schema_hash",
    "job_status",
    "error_message",
    "file_format",
)


def latest_per_key(manifests: DataFrame, columns=MANIFEST_COLUMNS) -> DataFrame:
    """One manifest row per batch key: the latest received, ties to the larger batch_id."""
    carried = [c for c in columns if c not in (*BATCH_KEY, "received_at", "batch_id")]
    pick = F.max(F.struct("received_at", "batch_id", *carried)).alias("_current")
    chosen = manifests.groupBy(*BATCH_KEY).agg(pick)
    return chosen.select(
        *[F.col(c) if c in BATCH_KEY else F.col(f"_current.{c}").alias(c) for c in columns]
    )


def current_batches(manifests: DataFrame, file_format: str | None = "parquet") -> DataFrame:
    """The current delivery of every batch key, among deliveries of ``file_format``.

    ``None`` considers deliveries of any format. Repeated manifest rows are
    copies of each other and collapse in the aggregation.
    """
    if file_format is not None:
        manifests = manifests.where(F.col("file_format") == F.lit(file_format))
    return latest_per_key(manifests)


def current_deliveries(manifests: DataFrame) -> DataFrame:
    """Every batch key with its current delivery, how many deliveries it had and the first arrival."""
    latest = F.max(F.struct("received_at", "batch_id", "file_format", "job_status")).alias("_current")
    agg = manifests.groupBy(*BATCH_KEY).agg(
        latest,
        F.count_distinct("batch_id").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
    )
    return agg.select(
        *BATCH_KEY,
        F.col("_current.batch_id").alias("batch_id"),
        F.col("_current.received_at").alias("received_at"),
        F.col("_current.file_format").alias("file_format"),
        F.col("_current.job_status").alias("job_status"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        "first_received_at",
    )


def missing_deliveries(
    sources: DataFrame, manifests: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Active source-days in [start_date, end_date] with no delivery of any format."""
    span = F.sequence(F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date)))
    expected = sources.where(F.col("is_active")).select(
        "source_id", "source_name", F.explode(span).alias("batch_date")
    )
    delivered = manifests.select(*BATCH_KEY).distinct()
    return expected.join(delivered, BATCH_KEY, "left_anti").select("source_id", "source_name", "batch_date")
