"""Applying resent deliveries while their lines stream in.

Each micro-batch stores its lines, then judges the deliveries it touched: a
complete one is stored or rejected whole. No state is kept in memory, so a
line is never too late. Every write is a new numbered folder, and the outcome
of a delivery, written last, names the folders of its records and failures.
A micro-batch that runs again after a stop therefore changes nothing: its
lines count once, and its newer outcome replaces the older.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.common import records_of
from feedlens.plans.storage import Warehouse
from feedlens.schemas import RECORD_INPUT_COLUMNS, RECORD_TABLE_SCHEMA
from feedlens.session import materialize, prepare, scratch_path
from feedlens.sources.lines import coerce_lines, line_failures, parse_lines
from feedlens.sources.resends import first_arrivals, mark_announced, resend_progress
from feedlens.sources.tables import read_table
from feedlens.streaming.feeds import read_stream

ARRIVALS = "arrival_id bigint, batch_id bigint, line_no int, arrived_at timestamp, line string"
FAILURES = "batch_id bigint, line_no int, column string, check string, value string"
OUTCOMES = (
    "batch_id bigint, lines_received bigint, last_arrival timestamp, rejected boolean, stored_records bigint, "
    "records_version int, failures_version int"
)


def judge_arrivals(wh: Warehouse, manifests: DataFrame, arrived: DataFrame) -> None:
    """Store newly arrived lines and judge every delivery that they complete or change."""
    version = wh.append("resend_arrivals", arrived)
    arrivals = wh.appended("resend_arrivals", ARRIVALS)
    touched = manifests.join(arrivals.where(F.col("v") == version), "batch_id", "left_semi")
    # Read by the record stage, the failure stage and the outcome: pick the first arrivals once.
    first = materialize(first_arrivals(records_of(arrivals, touched)), "resend-lines")
    progress = resend_progress(touched, first)
    complete = progress.where("complete").select("batch_id", "source_id", "batch_date")
    parsed = parse_lines(first.join(complete, "batch_id", "left_semi"))

    failures_version = wh.append("resend_failures", line_failures(parsed))
    failures = wh.of_write("resend_failures", FAILURES, failures_version)
    rejected = failures.select("batch_id").distinct().withColumn("rejected", F.lit(True))

    accepted = complete.join(rejected, "batch_id", "left_anti")
    records_version = wh.append_records(coerce_lines(parsed).join(accepted, "batch_id").select(*RECORD_INPUT_COLUMNS))
    records = wh.of_write("records", RECORD_TABLE_SCHEMA, records_version)
    stored = records.groupBy("batch_id").agg(F.count(F.lit(1)).alias("stored_records"))

    outcomes = progress.join(rejected, "batch_id", "left").join(stored, "batch_id", "left")
    wh.append(
        "resend_outcomes",
        outcomes.select(
            "batch_id",
            "lines_received",
            "last_arrival",
            F.coalesce("rejected", F.lit(False)).alias("rejected"),
            F.coalesce("stored_records", F.lit(0)).cast("bigint").alias("stored_records"),
            F.lit(records_version).alias("records_version"),
            F.lit(failures_version).alias("failures_version"),
        ),
    )


def apply_resends(
    spark: SparkSession, root: str, state: str, *, max_files_per_trigger: int | None = None
) -> Warehouse:
    """Consume the available lines; those of no announced delivery go to ``<state>/resend_quarantine``."""
    wh = Warehouse(prepare(spark), state)
    manifests = read_table(spark, root, "resend_manifests")
    lines = mark_announced(read_stream(spark, root, "resend_lines", max_files_per_trigger), manifests)
    checkpoints = f"{wh.root}/_checkpoints"
    queries = [
        lines.where("announced")
        .drop("announced")
        .writeStream.foreachBatch(lambda arrived, _: judge_arrivals(wh, manifests, arrived))
        .option("checkpointLocation", f"{checkpoints}/resends")
        .trigger(availableNow=True)
        .start(),
        lines.where("NOT announced")
        .drop("announced")
        .writeStream.format("parquet")
        .option("path", f"{wh.root}/resend_quarantine")
        .option("checkpointLocation", f"{checkpoints}/resend_quarantine")
        .trigger(availableNow=True)
        .start(),
    ]
    for query in queries:
        query.awaitTermination()
    return wh


def latest_outcomes(wh: Warehouse) -> DataFrame:
    """The newest outcome of every delivery of which lines have arrived."""
    return wh.newest("resend_outcomes", OUTCOMES, "batch_id")


def resent_records(wh: Warehouse) -> DataFrame:
    """Stored records of the accepted deliveries."""
    current = latest_outcomes(wh).select("batch_id", F.col("records_version").alias("v"))
    return wh.appended("records", RECORD_TABLE_SCHEMA).join(current, ["batch_id", "v"], "left_semi").drop("v")


def resend_failures(wh: Warehouse) -> DataFrame:
    """Every failure of the rejected deliveries."""
    current = latest_outcomes(wh).select("batch_id", F.col("failures_version").alias("v"))
    return wh.appended("resend_failures", FAILURES).join(current, ["batch_id", "v"], "left_semi").drop("v")


def stream_resends(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Apply the stream of resent lines; one row per announced delivery with its state.

    ``incomplete`` deliveries wait for lines, ``rejected`` ones have an invalid
    line, ``accepted`` ones are stored. One announced without lines is accepted.
    """
    wh = apply_resends(spark, root, state or scratch_path(spark, "resends"))
    rows = read_table(spark, root, "resend_manifests").join(latest_outcomes(wh), "batch_id", "left")
    received = F.coalesce("lines_received", F.lit(0)).cast("bigint")
    complete = received == F.col("line_count")
    state_name = F.when(~complete, "incomplete").when(F.col("rejected"), "rejected").otherwise("accepted")
    return rows.select(
        "batch_id",
        "source_id",
        "batch_date",
        received.alias("lines_received"),
        state_name.alias("state"),
        F.when(complete, F.greatest("received_at", "last_arrival")).alias("completed_at"),
        F.coalesce("stored_records", F.lit(0)).cast("bigint").alias("stored_records"),
    )
