"""Deliveries that a source sends once more, line by line.

A manifest announces how many lines the delivery has. The lines arrive in any
order, some of them twice; the first arrival of a line number counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_announced(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Add ``announced``: whether a manifest lists the delivery and the line number lies within its line count."""
    counts = manifests.select("batch_id", "line_count")
    within = F.col("line_no").between(F.lit(1), F.col("line_count"))
    return lines.join(counts, "batch_id", "left").select(*lines.columns, F.coalesce(within, F.lit(False)).alias("announced"))


def first_arrivals(lines: DataFrame) -> DataFrame:
    """One row per delivery and line number: the earliest arrival, ties going to the smaller arrival_id."""
    first = lines.groupBy("batch_id", "line_no").agg(F.min(F.struct("arrived_at", "arrival_id", "line")).alias("_first"))
    return first.select("batch_id", "line_no", "_first.arrived_at", "_first.line")


def resend_progress(manifests: DataFrame, first: DataFrame) -> DataFrame:
    """Manifests with the number of lines received, the last first arrival, and whether the delivery is complete."""
    received = first.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines_received"), F.max("arrived_at").alias("last_arrival")
    )
    progress = manifests.join(received, "batch_id", "left")
    progress = progress.withColumn("lines_received", F.coalesce("lines_received", F.lit(0)).cast("bigint"))
    return progress.withColumn("complete", F.col("lines_received") == F.col("line_count"))
