"""Keeping a warehouse in order: what it holds, what it may drop, and whom to tell about new incidents.

Called without a ``warehouse``, each job first loads a fresh one from the
input tables: current batches, then their valid redeliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.merges import INCIDENT_KEY, incident_id
from feedlens.plans.monitor import apply_redeliveries, load_current_batches
from feedlens.plans.storage import Warehouse
from feedlens.schemas import BATCH_KEY, UNRESOLVED
from feedlens.session import materialize, prepare
from feedlens.sources.tables import FeedTables

#: Days of records that reports look back on.
KEEP_DAYS = 60
DEFAULT_DAY = dt.date(2026, 7, 10)

#: The queue of alerts, and with them the state in which each incident was last looked at.
ALERTS = (
    "alert_id string, owner_team string, source_id bigint, source_name string, batch_date date, metric_name string, "
    "reason string, severity string, title string, status string"
)


def _loaded(spark: SparkSession, root: str, warehouse: Warehouse | str | None) -> tuple[FeedTables, Warehouse]:
    t = FeedTables(prepare(spark), root)
    if isinstance(warehouse, Warehouse):
        return t, warehouse
    wh = Warehouse(spark, warehouse)
    if warehouse is None:
        load_current_batches(spark, t, wh)
        apply_redeliveries(t, wh)
    return t, wh


def warehouse_audit(spark: SparkSession, root: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Each stored batch of a registered source with its job, and whether all counts of its records agree.

    ``row_count`` was noted with the batch and ``inserted_records`` with the
    job; ``stored_records`` are counted now. Records that expired are missing here, too.
    """
    t, wh = _loaded(spark, root, warehouse)
    sources = wh.read("sources") if wh.has("sources") else t.feed_sources
    jobs = wh.read("jobs").select(*BATCH_KEY, "inserted_records", F.col("status").alias("job_status"), "error_message")
    counts = wh.records().groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored"))
    rows = wh.read("batches").join(sources.select("source_id", "source_name"), "source_id")
    rows = rows.join(jobs, BATCH_KEY, "left").join(counts, "batch_id", "left")
    stored = F.coalesce("stored", F.lit(0))
    same = (F.col("row_count") == F.col("inserted_records")) & (F.col("row_count") == stored)
    return rows.select(
        "source_id",
        "source_name",
        "batch_date",
        "received_at",
        "schema_version",
        (~F.col("schema_hash").eqNullSafe(F.col("expected_schema_hash"))).alias("schema_drift"),
        "row_count",
        "inserted_records",
        stored.alias("stored_records"),
        "job_status",
        "error_message",
        F.coalesce(same, F.lit(False)).alias("consistent"),
    )


def apply_retention(
    spark: SparkSession,
    root: str,
    warehouse: Warehouse | str | None = None,
    *,
    as_of_date: dt.date = DEFAULT_DAY,
    keep_days: int = KEEP_DAYS,
) -> DataFrame:
    """Drop stored records that were replaced or are old; one row per stored batch with its records before and after.

    Batches of the last ``keep_days`` are ``recent``. Older ones are ``investigated``
    while they have an unresolved incident, and otherwise ``expired``: they lose
    their records. Batches, jobs, metrics and incidents stay. The old files stay,
    too, until you delete what ``Warehouse.unused_folders`` lists.
    """
    t, wh = _loaded(spark, root, warehouse)
    # In a fresh warehouse, the incidents to look into are those that earlier runs stored.
    incidents = wh.read("incidents") if warehouse is not None and wh.has("incidents") else t.incident_state
    unresolved = incidents.where(F.col("status").isin(*UNRESOLVED)).select(*BATCH_KEY).distinct()
    counts = wh.records().groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    batches = wh.read("batches").join(unresolved.withColumn("unresolved", F.lit(True)), BATCH_KEY, "left")
    recent = F.col("batch_date") >= F.date_sub(F.lit(str(as_of_date)).cast("date"), keep_days)
    state = F.when(recent, "recent").when(F.col("unresolved"), "investigated").otherwise("expired")
    before = batches.join(counts, "batch_id", "left").select(
        *BATCH_KEY, "batch_id", state.alias("state"), F.coalesce("n", F.lit(0)).alias("records_before")
    )
    before = materialize(before, "retention")
    wh.compact_records(before.where("state = 'expired'"))
    after = wh.records().groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    left = before.join(after, "batch_id", "left")
    return left.select(*BATCH_KEY, "state", "records_before", F.coalesce("n", F.lit(0)).alias("records_after"))


def queue_alerts(t: FeedTables, wh: Warehouse) -> DataFrame:
    """Queue an alert for each stored incident that opened, reopened or became critical since this last ran.

    One write stores the alerts together with the state of every changed incident.
    Running again therefore queues nothing twice, and a run that stops before
    the write leaves all changes to the next. Returns the new alerts.
    """
    sources = (wh.read("sources") if wh.has("sources") else t.feed_sources).where("is_active")
    state = F.struct("status", "severity")
    seen = wh.newest("alerts", ALERTS, "alert_id").select("alert_id", state.alias("seen"))
    first = t.incident_state.select(incident_id().alias("alert_id"), state.alias("first"))
    now = wh.read("incidents").select(incident_id().alias("alert_id"), *INCIDENT_KEY, "status", "severity", "title")
    both = now.join(seen, "alert_id", "left").join(first, "alert_id", "left")
    both = both.withColumn("before", F.coalesce("seen", "first"))
    was, unresolved = F.col("before.status"), F.col("status") != "resolved"
    worse = (F.col("before.severity") == "warning") & (F.col("severity") == "critical")
    reason = (
        F.when(F.col("before").isNull() & unresolved, "opened")
        .when((was == "resolved") & unresolved, "reopened")
        .when((was != "resolved") & unresolved & worse, "escalated")
    )
    changed = both.where(F.col("before").isNull() | (F.col("before") != state))
    owned = changed.join(sources.select("source_id", "source_name", "owner_team"), "source_id", "left")
    owned = owned.withColumn("reason", F.when(F.col("owner_team").isNotNull(), reason))
    names = [column.split()[0] for column in ALERTS.split(", ")]
    number = wh.append("alerts", owned.select(*names))
    return wh.of_write("alerts", ALERTS, number).where("reason IS NOT NULL").drop("alert_id", "status")


def alert_owners(spark: SparkSession, root: str, warehouse: Warehouse | str | None = None) -> DataFrame:
    """Alerts to the owners of active sources about incidents that opened, reopened or became critical."""
    return queue_alerts(*_loaded(spark, root, warehouse))
