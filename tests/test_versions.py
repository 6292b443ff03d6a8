"""Record history, released records and value drift on hand-built rows."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlens.plans import drift, versions
from feedlens.plans.storage import Warehouse

from tables import line, write_root

DAY, NEXT, LATER = dt.date(2026, 5, 1), dt.date(2026, 5, 2), dt.date(2026, 5, 3)
EVENT = dt.datetime(2026, 5, 1, 10)
FIRST = dt.datetime(2026, 5, 1, 11)
SECOND, THIRD, FOURTH = (FIRST + dt.timedelta(days=d) for d in (1, 2, 3))


@pytest.fixture()
def delivered_again(scratch):
    """A batch delivered four times: a stays, b has two copies at first, c is withdrawn and comes back."""
    return write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 3, True)],
        manifests=[
            (10, 1, DAY, FIRST, "success", "parquet"),
            (10, 1, DAY, FIRST, "success", "parquet"),
            (11, 1, DAY, SECOND, "success", "jsonl"),
            (12, 1, DAY, SECOND + dt.timedelta(hours=1), "success", "jsonl"),
        ],
        records=[(10, 1, DAY, rid, EVENT, "{}") for rid in ("a", "b", "b", "c", None)],
        drops=[(11, 1, line("a")), (11, 2, line("b")), (12, 1, line("a")), (12, 2, "{cut sho")],
        resends=[(20, 1, DAY, THIRD, 3), (21, 1, DAY, FOURTH, 0), (22, 1, DAY, FOURTH, 1)],
        resend_lines=[(n, 20, n, THIRD, line(rid)) for n, rid in enumerate(("a", "b", "c"), 1)],
    )


def test_history_joins_deliveries_that_hold_the_same(spark, delivered_again):
    rows = versions.record_history(spark, delivered_again).collect()
    assert {(r.external_record_id, r.copies, r.valid_from, r.valid_to) for r in rows} == {
        ("a", 1, FIRST, FOURTH),
        ("b", 2, FIRST, SECOND),
        ("b", 1, SECOND, FOURTH),
        ("c", 1, FIRST, SECOND),
        ("c", 1, THIRD, FOURTH),
        (None, 1, FIRST, SECOND),
    }
    assert len(rows) == 6 and {r.amount for r in rows} == {Decimal("1.50")}


def test_history_without_redeliveries_is_the_batch(spark, sf001):
    """Copies valid at the start are what the first delivery of each batch key holds."""
    history = versions.record_history(spark, sf001)
    manifests = spark.read.parquet(f"{sf001}/batch_manifests.parquet")
    once = manifests.groupBy("source_id", "batch_date").agg(
        F.count_distinct("batch_id").alias("n"), F.min("batch_id").alias("batch_id"), F.min("file_format").alias("file_format")
    )
    resent = spark.read.parquet(f"{sf001}/resend_manifests.parquet")
    once = once.where("n = 1 AND file_format = 'parquet'").join(resent, ["source_id", "batch_date"], "left_anti")
    records = spark.read.parquet(f"{sf001}/batch_records.parquet").select("batch_id")
    want = Counter(r.batch_id for r in records.join(once, "batch_id", "left_semi").collect())
    got = history.where("valid_to IS NULL").join(once, ["source_id", "batch_date"]).groupBy("batch_id").agg(F.sum("copies").alias("n"))
    assert want and {r.batch_id: r.n for r in got.collect()} == want


def test_release_takes_the_newest_record_of_fine_batches(spark, scratch):
    def at(day, hour=11):
        return dt.datetime.combine(day, dt.time(hour))

    root = write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 20, True), (2, "two", 20, False)],
        manifests=[
            (10, 1, DAY, at(DAY), "success", "parquet"),
            (11, 1, NEXT, at(NEXT), "success", "parquet"),
            (12, 1, LATER, at(LATER), "failed", "parquet"),
            (13, 2, DAY, at(DAY), "success", "parquet"),
            (14, 9, DAY, at(DAY), "success", "parquet"),
        ],
        records=[
            *[(10, 1, DAY, f"r{n}", at(DAY, 10), '{"n": 1}') for n in range(20)],
            *[(11, 1, NEXT, f"r{n}", at(NEXT, 10), '{"n": 2}') for n in range(1, 20)],
            (11, 1, NEXT, None, at(NEXT, 10), '{"n": 2}'),
            *[(12, 1, LATER, f"r{n}", at(LATER, 10), '{"n": 3}') for n in range(20)],
            *[(13, 2, DAY, "r1", at(DAY, hour), f'{{"hour": {hour}}}') for hour in (9, 10, 8)],
            (14, 9, DAY, "r1", at(DAY, 10), "{}"),
        ],
    )
    wh = Warehouse(spark, os.path.join(scratch, "warehouse"))
    rows = {(r.source_id, r.external_record_id): r for r in versions.release_records(spark, root, wh).collect()}
    # Source 2 delivered 3 of 20 records, a third of them copies of others: its batch is held back.
    assert set(rows) == {(1, f"r{n}") for n in range(20)}
    assert (rows[1, "r0"].batch_date, rows[1, "r0"].payload) == (DAY, '{"n": 1}')
    assert {(r.batch_date, r.payload) for (_, rid), r in rows.items() if rid != "r0"} == {(NEXT, '{"n": 2}')}
    held = Counter((r.batch_id, r.reason.split(" of ")[0]) for r in wh.read("quarantined_records").collect())
    assert held == {(11, "no record id"): 1, (12, "critical breach"): 20, (13, "critical breach"): 3}


def test_cumulative_distance_equals_a_plain_comparison(spark):
    """Many days of one source with repeated values, dealt into several slices."""
    values = [(1, day, float((day * 7919 + k * 104729) % 53), 1 + k % 3) for day in range(0, 60, 3) for k in range(40)]
    counts = spark.createDataFrame(values, "source_id bigint, day int, value double, n bigint")
    counts = counts.groupBy("source_id", "day", "value").agg(F.sum("n").alias("n"))
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.day: r.distance for r in drift.cumulative_distances(counts).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)

    def share(days, x):
        chosen = [(v, n) for _, day, v, n in values if day in days]
        return sum(n for v, n in chosen if v <= x) / sum(n for _, n in chosen)

    for day in range(3, 60, 3):
        before = range(day - 28, day)
        assert got.pop(day) == pytest.approx(max(abs(share([day], x) - share(before, x)) for x in range(53)))
    assert not got
