"""Reports for reviewing sources with their owners: service levels, volumes, gaps and overdue work."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import is_missing
from feedlens.operators.incidents import classify_thresholds
from feedlens.operators.metrics import completeness_expr, null_rate_expr
from feedlens.plans.audits import missing_deliveries
from feedlens.plans.common import metrics_of, parquet_batches
from feedlens.schemas import BATCH_KEY, CRITICAL_COLUMNS, DEFAULT_AS_OF, MEASURED_COLUMNS, UNRESOLVED
from feedlens.session import prepare
from feedlens.sources.tables import FeedTables

STALE_AS_OF = dt.datetime(2026, 6, 30, 4, 0, 0)
#: Shortest age in days of each bucket, oldest first.
AGE_BUCKETS = ((90, "90+"), (30, "30-89"), (7, "7-29"), (0, "0-6"))


def _tables(spark: SparkSession, root: str) -> FeedTables:
    return FeedTables(prepare(spark), root)


def _micros_until(as_of: dt.datetime, column: str) -> F.Column:
    return F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(column)


def stale_sources(spark: SparkSession, root: str, as_of: dt.datetime = STALE_AS_OF) -> DataFrame:
    """Active sources whose newest delivery is older than their freshness SLA, or that never delivered."""
    t = _tables(spark, root)
    arrived = t.batch_manifests.where(F.col("received_at") <= F.lit(as_of).cast("timestamp"))
    newest = arrived.groupBy("source_id").agg(F.max("received_at").alias("last_received_at"))
    sources = t.feed_sources.where("is_active").join(newest, "source_id", "left")
    age, sla = _micros_until(as_of, "last_received_at"), F.col("freshness_sla_minutes")
    stale = F.col("last_received_at").isNull() | (age > sla.cast("bigint") * 60_000_000)
    return sources.where(stale).select(
        "source_id", "source_name", "owner_team", "freshness_sla_minutes", "last_received_at",
        (age / 3.6e9 - sla / 60.0).alias("hours_overdue"),
    )


def incident_aging(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Unresolved incidents per owning team, severity and age since they were opened."""
    t = _tables(spark, root)
    unresolved = t.incident_state.where(F.col("status").isin(*UNRESOLVED))
    days = F.greatest(F.lit(0), F.floor(_micros_until(as_of, "opened_at") / 86.4e9)).cast("int")
    aged = unresolved.join(t.feed_sources.select("source_id", "owner_team"), "source_id").withColumn("days", days)
    bucket = F.coalesce(*[F.when(F.col("days") >= least, name) for least, name in AGE_BUCKETS])
    return aged.groupBy("owner_team", "severity", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("incidents"), F.max("days").alias("oldest_days")
    )


def sla_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Batches within the freshness SLA, missing days, failed jobs and drift per source and month."""
    t = _tables(spark, root)
    month = F.trunc("batch_date", "month").alias("month")
    slas = t.feed_sources.select("source_id", "freshness_sla_minutes")
    delivered = metrics_of(t).join(slas, "source_id").groupBy("source_id", month).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("freshness_lag_minutes") <= F.col("freshness_sla_minutes")).alias("within_sla"),
        F.count_if(F.col("failed_jobs_count") > 0).alias("failed_jobs"),
        F.count_if("schema_drift_flag").alias("drifted"),
        F.sum("total_records").alias("total_records"),
    )
    missing = missing_deliveries(spark, root).groupBy("source_id", month).agg(F.count(F.lit(1)).alias("missing_days"))
    rows = delivered.join(missing, ["source_id", "month"], "full_outer").na.fill(0)
    return rows.select(
        "source_id", "month", "batches", "within_sla", "missing_days", "failed_jobs", "drifted", "total_records",
        (F.col("within_sla") / (F.col("batches") + F.col("missing_days"))).alias("sla_rate"),
    )


def weekday_volume_profile(spark: SparkSession, root: str) -> DataFrame:
    """Median records of each source's successful batches per weekday, against its registered expectation."""
    t = _tables(spark, root)
    expected = F.col("expected_daily_records")
    profile = metrics_of(t).where(F.col("failed_jobs_count") == 0).groupBy(
        "source_id", (F.weekday("batch_date") + 1).alias("weekday")
    ).agg(F.count(F.lit(1)).alias("batches"), F.median("total_records").alias("median_records"))
    return profile.join(t.feed_sources.select("source_id", expected), "source_id").select(
        "source_id", "weekday", "batches", "median_records", expected,
        ((F.col("median_records") - expected) / expected).alias("median_delta"),
    )


def missing_field_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """How much each field is missing in batches that breach the completeness or null rate."""
    t = _tables(spark, root)
    missing = {c: F.count_if(is_missing(c, floating=c == "amount")).alias(c) for c in MEASURED_COLUMNS}
    counters = t.batch_records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), *missing.values())
    batches = parquet_batches(t).join(t.feed_sources, "source_id", "left_semi").select("batch_id", *BATCH_KEY)
    counted = batches.join(counters, "batch_id", "left").na.fill(0)

    def total(columns: tuple[str, ...]) -> F.Column:
        return sum((F.col(c) for c in columns), F.lit(0))

    rates = counted.select(
        "*",
        completeness_expr(F.col("n"), total(CRITICAL_COLUMNS)).alias("completeness_rate"),
        null_rate_expr(F.col("n"), total(MEASURED_COLUMNS)).alias("null_rate"),
    )
    judged = classify_thresholds(rates, names=("completeness_rate", "null_rate")).where("severity IS NOT NULL")
    fields = [
        F.struct(F.lit(c).alias("field"), F.lit(c in CRITICAL_COLUMNS).alias("is_critical"), F.col(c).alias("missing_records"))
        for c in MEASURED_COLUMNS
    ]
    rows = counted.join(judged, BATCH_KEY, "left_semi").select(*BATCH_KEY, "n", F.inline(F.array(*fields)))
    share = F.when(F.col("n") == 0, 1.0).otherwise(F.try_divide("missing_records", "n"))
    return rows.select(*BATCH_KEY, "field", "is_critical", "missing_records", share.alias("missing_share"))


def overlapping_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Batches that share record ids with other batches of their source, a sign of overlapping extraction windows."""
    records = _tables(spark, root).batch_records.where(F.col("external_record_id").isNotNull())
    pairs = records.select("source_id", "batch_id", "external_record_id").distinct()
    # Repeats within a batch are gone, so a window holds at most one row per batch of the source.
    holders = F.count(F.lit(1)).over(Window.partitionBy("source_id", "external_record_id"))
    counts = pairs.withColumn("holders", holders).groupBy("source_id", "batch_id").agg(
        F.count(F.lit(1)).alias("record_ids"), F.count_if(F.col("holders") > 1).alias("shared_ids")
    )
    return counts.where(F.col("shared_ids") > 0)
