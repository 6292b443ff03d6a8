"""The night's stages build on each other's stored tables."""

import datetime as dt
import os

from feedlens.plans import monitor, reports

from tables import line, write_root

DAY = dt.date(2026, 5, 1)
EVENT = dt.datetime(2026, 5, 1, 23)


def test_night_uses_the_merged_registry_and_redeliveries(spark, scratch):
    received = dt.datetime(2026, 5, 2, 1)
    root = write_root(
        os.path.join(scratch, "tables"),
        sources=[(1, "one", 1, True), (2, "retired", 9, False)],
        manifests=[(10, 1, DAY, received, "failed", "parquet"), (20, 2, DAY, received, "success", "parquet"),
                   (21, 2, DAY, received + dt.timedelta(minutes=5), "success", "jsonl")],
        records=[(10, 1, DAY, "a", EVENT, "{}"), (20, 2, DAY, "a", EVENT, "{}"), (20, 2, DAY, "a", EVENT, "{}")],
        drops=[(21, 1, line("a", ts="2026-05-01T23:00:00Z")), (21, 2, line("b"))],
        updates=[(1, "retired", "api", "sales", "team", 2, 60, received), (2, "new", "api", "sales", "team", 5, 60, received)],
    )
    warehouse = os.path.join(scratch, "warehouse")
    for _ in range(2):
        rows = {r.source_name: r for r in monitor.nightly_cycle(spark, root, warehouse).collect()}
        assert {name: r.status for name, r in rows.items()} == {"one": "critical", "retired": "critical", "new": "no_data"}
        assert rows["one"].open_incidents == 1
        # The redelivery has no repeated id, and the new expectation is two records.
        assert (rows["retired"].duplicate_rate, rows["retired"].record_count_delta) == (0.0, 0.0)

    # Reports over the warehouse show what the night stored, not the input tables.
    board = reports.status_board(spark, root, warehouse=warehouse).orderBy("position").collect()
    assert [(r.source_name, r.status) for r in board] == [("one", "critical"), ("retired", "critical"), ("new", "no_data")]
    recent = reports.recent_quality(spark, root, as_of_date="2026-05-02", days=5, warehouse=warehouse).collect()
    assert sorted((r.source_name, r.total_records) for r in recent) == [("one", 1), ("retired", 2)]
    (day,) = reports.source_history(spark, root, "retired", warehouse=warehouse).collect()
    assert (day.duplicate_rate, day.record_count_delta) == (0.0, 0.0)
    query = "SELECT count(*) AS n FROM metrics JOIN mart_source_status USING (source_id) WHERE status = :status"
    assert reports.sql_query(spark, root, query, {"status": "critical"}, warehouse).first().n == 2
    assert reports.open_incident_count(spark, root).first().open_incidents == 0
    assert reports.open_incident_count(spark, root, warehouse).first().open_incidents > 0
