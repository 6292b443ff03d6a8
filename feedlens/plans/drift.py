"""How far the values of a batch depart from those its source delivered shortly before.

A source that starts to send cents instead of euros, or new status codes,
still delivers complete and punctual batches. Its amounts and statuses are
distributed differently, though, which the distances here measure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.plans.common import parquet_batches, parquet_records
from feedlens.schemas import BATCH_KEY
from feedlens.session import materialize, prepare
from feedlens.sources.tables import FeedTables

#: Days before a batch whose values it is compared with.
EARLIER_DAYS = 28


def _earlier(count: str, *key: str) -> Column:
    """The sum of ``count`` over the days before, within rows of equal ``key`` that are one per ``day``."""
    days = Window.partitionBy(*key).orderBy("day").rangeBetween(-EARLIER_DAYS, -1)
    return F.coalesce(F.sum(count).over(days), F.lit(0))


def value_counts(records: DataFrame, value: Column) -> DataFrame:
    """How often each source delivered each present ``value`` on each ``day`` (days since 1970)."""
    rows = records.select("source_id", F.unix_date("batch_date").alias("day"), value.alias("value"))
    return rows.where("value IS NOT NULL").groupBy("source_id", "day", "value").agg(F.count(F.lit(1)).alias("n"))


def day_totals(counts: DataFrame) -> DataFrame:
    """Values of each source and day, and of the days before it."""
    totals = counts.groupBy("source_id", "day").agg(F.sum("n").alias("batch_values"))
    return totals.withColumn("earlier_values", _earlier("batch_values", "source_id"))


def share_distances(counts: DataFrame) -> DataFrame:
    """Half the summed difference between the shares of each value in a batch and before it.

    Both sides' shares add up to 1, so this is also the sum of what values gained, which only values in the batch can do.
    """
    totals = day_totals(counts).where("earlier_values > 0")
    both = counts.withColumn("earlier", _earlier("n", "source_id", "value")).join(totals, ["source_id", "day"])
    gain = F.greatest(F.col("n") / F.col("batch_values") - F.col("earlier") / F.col("earlier_values"), F.lit(0.0))
    return both.groupBy("source_id", "day", "batch_values", "earlier_values").agg(F.sum(gain).alias("distance"))


def _slice_distances(values: pd.DataFrame, days: pd.DataFrame) -> Iterator[tuple[int, float]]:
    """For each day with values in a slice, the greatest difference between the cumulative shares within the slice."""
    values = values.sort_values("value")
    day, value, n = (values[c].to_numpy() for c in ("day", "value", "n"))
    for row in days.itertuples():
        own, before = day == row.day, (day >= row.day - EARLIER_DAYS) & (day < row.day)
        if not row.earlier_values or not own.any():
            continue
        upto = row.below + np.cumsum(n[own])
        earlier = row.earlier_below + np.concatenate([[0], np.cumsum(n[before])])
        # Between two values of the batch only the earlier share grows, so it differs most at a value or just below one.
        for count, side in ((upto, "right"), (upto - n[own], "left")):
            reached = earlier[np.searchsorted(value[before], value[own], side)]
            yield row.day, float(np.abs(count / row.batch_values - reached / row.earlier_values).max())


def _distances_in_slice(key: tuple, values: pd.DataFrame, days: pd.DataFrame) -> pd.DataFrame:
    found = pd.DataFrame(_slice_distances(values, days), columns=["day", "distance"])
    return found.assign(source_id=key[0])[["source_id", "day", "distance"]]


def cumulative_distances(counts: DataFrame) -> DataFrame:
    """The greatest difference, over all x, between the shares of values up to x in a batch and before it.

    Values are dealt by range into slices, so that a source with a large part
    of all records is spread over many tasks. What a slice has to know of the
    values below it is one number per day.
    """
    ranged = counts.repartitionByRange("source_id", "value").withColumn("slice", F.spark_partition_id())
    counts = materialize(ranged, "value-counts")
    totals = day_totals(counts)
    sizes = counts.groupBy("source_id", "slice", "day").agg(F.sum("n").alias("n"))
    days = counts.select("source_id", "slice").distinct().join(totals, "source_id")
    days = days.join(sizes, ["source_id", "slice", "day"], "left").na.fill(0, ["n"])
    lower = Window.partitionBy("source_id", "day").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("below", F.coalesce(F.sum("n").over(lower), F.lit(0))).drop("n")
    days = materialize(days.withColumn("earlier_below", _earlier("below", "source_id", "slice")), "slice-days")
    slices = counts.groupBy("source_id", "slice").cogroup(days.groupBy("source_id", "slice"))
    found = slices.applyInPandas(_distances_in_slice, "source_id bigint, day int, distance double")
    return totals.join(found.groupBy("source_id", "day").agg(F.max("distance").alias("distance")), ["source_id", "day"])


def value_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance (0 alike, 1 nothing in common) of each batch's amounts and statuses from the 28 days before.

    A field has a row only if the batch and the days before it have values. NULL and NaN are none.
    """
    t = FeedTables(prepare(spark), root)
    batches = parquet_batches(t).join(t.feed_sources, "source_id", "left_semi").select("batch_id", *BATCH_KEY)
    records = parquet_records(t).drop(*BATCH_KEY).join(batches, "batch_id")
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    fields = {
        "amount": cumulative_distances(value_counts(records, amount)),
        "status": share_distances(value_counts(records, F.col("status"))),
    }
    amounts, statuses = (rows.withColumn("field", F.lit(name)) for name, rows in fields.items())
    return amounts.unionByName(statuses).select(
        "source_id", F.date_from_unix_date("day").alias("batch_date"), "field", "batch_values", "earlier_values", "distance"
    )
