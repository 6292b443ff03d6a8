"""Redeliveries, sent whole or line by line, on hand-built rows."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from feedlens.plans import redeliveries
from feedlens.streaming import resends

from tables import line, write_root

DAY = dt.date(2026, 5, 1)
EVENT = dt.datetime(2026, 5, 1, 10)
FIRST = dt.datetime(2026, 5, 2, 1)
AGAIN = dt.datetime(2026, 5, 5, 1)


def _at(minute):
    return AGAIN + dt.timedelta(minutes=minute)


def _stored(incident_id, metric, status):
    return (incident_id, 1, DAY, metric, 0.5, 0.1, "critical", status, "title", "details", FIRST, None)


@pytest.fixture()
def root(scratch):
    """One batch of four records, of which a resend keeps a, changes b, drops c, adds d and repeats no null id."""
    return write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 3, True)],
        manifests=[(10, 1, DAY, FIRST, "success", "parquet")],
        records=[(10, 1, DAY, rid, EVENT, "{}") for rid in ("a", "a", "b", "c", None)],
        incidents=[_stored("i1", "duplicate_rate", "open"), _stored("i2", "freshness_lag_minutes", "resolved")],
        resends=[(20, 1, DAY, AGAIN, 4), (21, 1, dt.date(2026, 5, 2), AGAIN, 2), (22, 1, dt.date(2026, 5, 3), AGAIN, 0),
                 (23, 1, dt.date(2026, 5, 4), AGAIN, 1)],
        resend_lines=[
            (1, 20, 2, _at(1), line("b", amount=2.5)),
            (2, 20, 1, _at(2), line("a")),
            (3, 21, 1, _at(3), line("x")),
            (4, 99, 1, _at(4), line("nobody announced this delivery")),
            (5, 20, 9, _at(5), line("beyond the line count")),
            (6, 20, 3, _at(9), line("a later copy that does not count")),
            (7, 20, 4, _at(7), " "),
            (8, 20, 3, _at(6), line("d")),
            (9, 23, 1, _at(8), "{cut sho"),
        ],
    )


STATES = {
    (20, 4, "accepted", _at(7), 3),
    (21, 1, "incomplete", None, 0),
    (22, 0, "accepted", AGAIN, 0),
    (23, 1, "rejected", _at(8), 0),
}


def _states(df):
    return {(r.batch_id, r.lines_received, r.state, r.completed_at, r.stored_records) for r in df.collect()}


def test_resends_are_stored_or_rejected_whole(spark, root, scratch):
    state = os.path.join(scratch, "state")
    assert _states(resends.stream_resends(spark, root, state)) == STATES
    wh = resends.Warehouse(spark, state)
    assert {r.external_record_id for r in resends.resent_records(wh).collect()} == {"a", "b", "d"}
    assert [(r.batch_id, r.check) for r in resends.resend_failures(wh).collect()] == [(23, "not_json")]
    quarantined = spark.read.parquet(f"{state}/resend_quarantine").collect()
    assert {r.arrival_id for r in quarantined} == {4, 5}


def test_resends_read_in_portions_and_restarted_give_the_same(spark, root, scratch):
    path, state = f"{root}/resend_lines.parquet", os.path.join(scratch, "state")
    lines = pq.read_table(path)
    parts = os.path.join(scratch, "parts")
    os.makedirs(f"{parts}/resend_lines.parquet")
    pq.write_table(pq.read_table(f"{root}/resend_manifests.parquet"), f"{parts}/resend_manifests.parquet")
    for start in (0, 7):
        pq.write_table(lines.slice(start, 7), f"{parts}/resend_lines.parquet/part-{start}.parquet")
        got = _states(resends.stream_resends(spark, parts, state))
    assert got == STATES
    wh = resends.Warehouse(spark, state)
    # A micro-batch that stopped before its progress was noted runs again.
    manifests = resends.read_table(spark, parts, "resend_manifests")
    resends.judge_arrivals(wh, manifests, resends.read_table(spark, root, "resend_lines").where("arrival_id IN (1, 7, 8)"))
    assert _states(resends.stream_resends(spark, parts, state)) == STATES
    assert sorted(r.external_record_id for r in resends.resent_records(wh).collect()) == ["a", "b", "d"]


def test_record_diff_matches_by_id(spark, root):
    rows = {r.batch_date: tuple(r)[2:] for r in redeliveries.redelivery_record_diff(spark, root).collect()}
    assert rows == {DAY: (1, 1, 1, 1, 1, 0), dt.date(2026, 5, 3): (0, 0, 0, 0, 0, 0)}


def test_impact_compares_metrics_and_incidents(spark, root):
    rows = {r.metric_name: r for r in redeliveries.redelivery_impact(spark, root).where("batch_id = 20").collect()}
    assert len(rows) == 7
    assert (rows["duplicate_rate"].value_before, rows["duplicate_rate"].value_after) == (0.2, 0.0)
    assert rows["duplicate_rate"].severity is None and rows["duplicate_rate"].incident_effect == "none"
    # The resend came four days later: its lag is critical and reopens the resolved incident.
    assert (rows["freshness_lag_minutes"].severity, rows["freshness_lag_minutes"].incident_effect) == ("critical", "changed")
    empty = {r.metric_name: r for r in redeliveries.redelivery_impact(spark, root).where("batch_id = 22").collect()}
    assert empty["null_rate"].value_before is None and empty["null_rate"].incident_effect == "opened"


def test_recovered_incidents_are_unresolved_and_fine_now(spark, root):
    rows = redeliveries.recovered_incidents(spark, root).collect()
    assert [(r.incident_id, r.stored_value, r.current_value) for r in rows] == [("i1", 0.5, 0.0)]
