"""Review reports on hand-built rows."""

import datetime as dt
import os

import pytest

from feedlens.plans import reviews

from tables import write_root

MONDAY = dt.date(2026, 5, 4)
NEXT = dt.date(2026, 5, 11)
NOW = dt.datetime(2026, 5, 12, 2)


def _incident(incident_id, source_id, opened, status="open"):
    return (incident_id, source_id, MONDAY, "null_rate", 0.5, 0.1, "critical", status, "t", "d", opened, None)


@pytest.fixture()
def root(scratch):
    def received(day, hour=1):
        return dt.datetime.combine(day, dt.time(hour)) + dt.timedelta(days=1)

    def event(day):
        return dt.datetime.combine(day, dt.time(23, 59)) + dt.timedelta(minutes=1)

    return write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 2, True), (2, "silent", 2, True), (3, "retired", 2, False)],
        manifests=[(10, 1, MONDAY, received(MONDAY), "success", "parquet"),
                   (11, 1, NEXT, received(NEXT), "success", "parquet"),
                   (30, 3, MONDAY, received(MONDAY, 3), "failed", "parquet")],
        records=[(10, 1, MONDAY, "a", event(MONDAY), "{}"), (11, 1, NEXT, "a", event(NEXT), "{}"),
                 (11, 1, NEXT, None, None, "{}"), (11, 1, NEXT, "b", event(NEXT), "{}"), (11, 1, NEXT, "b", event(NEXT), "{}")],
        incidents=[_incident("i1", 1, NOW - dt.timedelta(days=7)), _incident("i2", 1, NOW - dt.timedelta(days=7, seconds=-1)),
                   _incident("i3", 1, NOW + dt.timedelta(days=3)), _incident("i4", 3, NOW - dt.timedelta(days=90)),
                   _incident("i5", 1, NOW, "resolved"), _incident("i6", 9, NOW)],
    )


def test_source_is_stale_only_beyond_its_limit(spark, root):
    # The newest delivery came at 01:00 with a limit of 60 minutes.
    on_time = reviews.stale_sources(spark, root, NOW).collect()
    assert [(r.source_id, r.hours_overdue) for r in on_time] == [(2, None)]
    late = reviews.stale_sources(spark, root, NOW + dt.timedelta(minutes=30)).where("source_id = 1").collect()
    assert [r.hours_overdue for r in late] == [0.5]


def test_incident_ages_count_complete_days(spark, root):
    rows = {tuple(r)[2:] for r in reviews.incident_aging(spark, root, NOW).collect()}
    assert rows == {("7-29", 1, 7), ("0-6", 2, 6), ("90+", 1, 90)}


def test_scorecard_counts_missing_days(spark, root):
    rows = {(r.source_id, r.month.month): tuple(r)[2:] for r in reviews.sla_scorecard(spark, root).collect()}
    assert rows[1, 5] == (2, 2, 29, 0, 0, 5, 2 / 31)
    assert rows[2, 6] == (0, 0, 29, 0, 0, 0, 0.0)
    assert rows[3, 5] == (1, 0, 0, 1, 0, 0, 0.0)


def test_weekday_profile_takes_the_exact_median(spark, root):
    rows = reviews.weekday_volume_profile(spark, root).collect()
    assert [tuple(r) for r in rows] == [(1, 1, 2, 2.5, 2, 0.25)]


def test_missing_fields_of_breaching_batches(spark, root):
    rows = {(r.source_id, r.batch_date, r.field): (r.is_critical, r.missing_records, r.missing_share)
            for r in reviews.missing_field_breakdown(spark, root).collect()}
    assert len(rows) == 10
    assert rows[1, NEXT, "event_ts"] == (True, 1, 0.25) and rows[1, NEXT, "status"] == (False, 0, 0.0)
    assert rows[3, MONDAY, "amount"] == (False, 0, 1.0)


def test_batches_sharing_ids(spark, root):
    assert {tuple(r) for r in reviews.overlapping_extracts(spark, root).collect()} == {(1, 10, 1, 1), (1, 11, 2, 1)}
