"""Looking behind incidents: the records that caused them, and thresholds that fit a source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.incidents import build_incidents, classify_thresholds
from feedlens.plans.common import metrics_of, records_of
from feedlens.plans.monitor import append_records
from feedlens.plans.storage import Warehouse
from feedlens.schemas import BATCH_KEY, CRITICAL_COLUMNS, MEASURED_COLUMNS
from feedlens.session import materialize, prepare
from feedlens.sources.tables import FeedTables

JUDGED_FROM = dt.date(2026, 5, 31)


def _any_missing(columns: tuple[str, ...]) -> F.Column:
    return F.exists(F.array(*[F.col(c).isNull() for c in columns]), lambda missing: missing)


def incident_evidence(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The stored records behind each completeness, null-rate and duplicate incident, equal ones counted in ``copies``.

    Evidence is a missing value, or a record id that the batch has more than
    once. Without a ``warehouse``, the records are first stored in a fresh one.
    """
    t = FeedTables(prepare(spark), root)
    wh = Warehouse(spark, warehouse)
    if warehouse is None:
        append_records(spark, root, wh)
    evidence = {
        "completeness_rate": _any_missing(CRITICAL_COLUMNS),
        "null_rate": _any_missing(MEASURED_COLUMNS),
        "duplicate_rate": F.coalesce(F.col("repeated"), F.lit(False)),
    }
    metrics = wh.read("metrics") if wh.has("metrics") else metrics_of(t)
    raised = build_incidents(metrics, t.feed_sources).where(F.col("metric_name").isin(*evidence))
    metric_names = raised.groupBy(*BATCH_KEY).agg(F.collect_set("metric_name").alias("metric_names"))
    batches = materialize(wh.read("batches").select("batch_id", *BATCH_KEY).join(metric_names, BATCH_KEY), "evidence-batches")

    kinds = records_of(wh.records(), batches).groupBy("batch_id", *MEASURED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    kinds = materialize(kinds, "evidence-records")
    ids = kinds.where("external_record_id IS NOT NULL").groupBy("batch_id", "external_record_id")
    repeated = ids.agg((F.sum("copies") > 1).alias("repeated")).where("repeated")
    rows = kinds.join(repeated, ["batch_id", "external_record_id"], "left").join(batches, "batch_id")
    proven = F.array_compact(F.array(*[F.when(is_evidence, F.lit(name)) for name, is_evidence in evidence.items()]))
    rows = rows.withColumn("metric_name", F.explode(F.array_intersect("metric_names", proven)))
    return rows.select(*BATCH_KEY, "metric_name", *MEASURED_COLUMNS, "copies")


def source_thresholds(
    spark: SparkSession, root: str, warehouse: str | None = None, judged_from: dt.date = JUDGED_FROM
) -> DataFrame:
    """Thresholds from each source's own history, and the incidents they and the shared ones raise from ``judged_from`` on.

    At most 5% of a source's history is worse than its own warning limit, and at most 1% worse than its critical one.
    """
    stored = Warehouse(prepare(spark), warehouse).stored_inputs() if warehouse else None
    rated = classify_thresholds(metrics_of(FeedTables(spark, root, stored)))
    value = F.when(F.col("metric_name") == "record_count_delta", F.abs("metric_value")).otherwise(F.col("metric_value"))
    sign = F.when(F.col("metric_name") == "completeness_rate", -1.0).otherwise(1.0)
    key = ["source_id", "metric_name"]
    judged = F.col("batch_date") >= F.lit(str(judged_from)).cast("date")
    rated = materialize(rated.select(*key, "severity", judged.alias("judged"), (value * sign).alias("badness")), "rated")

    # One row per day of a source and metric.
    own = Window.partitionBy(*key)
    past = rated.where("NOT judged").select(
        *key, "badness", F.count(F.lit(1)).over(own.orderBy("badness")).alias("no_worse"), F.count(F.lit(1)).over(own).alias("n")
    )
    limits = past.groupBy(*key).agg(
        F.min(F.when(F.col("no_worse") * 100 >= F.col("n") * 95, F.col("badness"))).alias("warning"),
        F.min(F.when(F.col("no_worse") * 100 >= F.col("n") * 99, F.col("badness"))).alias("critical"),
    )
    both = limits.join(rated.where("judged").drop("judged"), key, "left")
    bad = F.col("badness")
    counts = both.groupBy(*key, "warning", "critical").agg(
        F.count("badness").alias("judged"),
        F.count_if(F.col("severity") == "warning").alias("shared_warnings"),
        F.count_if(F.col("severity") == "critical").alias("shared_criticals"),
        F.count_if((bad > F.col("warning")) & (bad <= F.col("critical"))).alias("own_warnings"),
        F.count_if(bad > F.col("critical")).alias("own_criticals"),
    )
    return counts.select(
        *key,
        (F.col("warning") * sign).alias("own_warning"),
        (F.col("critical") * sign).alias("own_critical"),
        "judged",
        "shared_warnings",
        "shared_criticals",
        "own_warnings",
        "own_criticals",
    )
