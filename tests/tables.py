"""Small input tables written by tests, with the same columns as the real feed tables."""

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us")
SCHEMAS = {
    "feed_sources": pa.schema([("source_id", pa.int64()), ("source_name", pa.string()), ("source_type", pa.string()),
                               ("domain", pa.string()), ("owner_team", pa.string()), ("expected_daily_records", pa.int64()),
                               ("freshness_sla_minutes", pa.int32()), ("is_active", pa.bool_()), ("created_at", TS)]),
    "batch_manifests": pa.schema([("batch_id", pa.int64()), ("source_id", pa.int64()), ("batch_date", pa.date32()),
                                  ("received_at", TS), ("schema_version", pa.string()), ("schema_hash", pa.string()),
                                  ("expected_schema_hash", pa.string()), ("job_status", pa.string()),
                                  ("error_message", pa.string()), ("file_format", pa.string())]),
    "batch_records": pa.schema([("batch_id", pa.int64()), ("source_id", pa.int64()), ("batch_date", pa.date32()),
                                ("external_record_id", pa.string()), ("event_ts", TS), ("customer_id", pa.string()),
                                ("amount", pa.float64()), ("status", pa.string()), ("payload", pa.string())]),
    "record_drops": pa.schema([("batch_id", pa.int64()), ("line_no", pa.int32()), ("line", pa.string())]),
    "incident_state": pa.schema([("incident_id", pa.string()), ("source_id", pa.int64()), ("batch_date", pa.date32()),
                                 ("metric_name", pa.string()), ("metric_value", pa.float64()),
                                 ("threshold_value", pa.float64()), ("severity", pa.string()), ("status", pa.string()),
                                 ("title", pa.string()), ("details", pa.string()), ("opened_at", TS), ("resolved_at", TS)]),
    "source_updates": pa.schema([("update_id", pa.int64()), ("source_name", pa.string()), ("source_type", pa.string()),
                                 ("domain", pa.string()), ("owner_team", pa.string()), ("expected_daily_records", pa.int64()),
                                 ("freshness_sla_minutes", pa.int32()), ("updated_at", TS)]),
    "resend_manifests": pa.schema([("batch_id", pa.int64()), ("source_id", pa.int64()), ("batch_date", pa.date32()),
                                   ("received_at", TS), ("schema_version", pa.string()), ("schema_hash", pa.string()),
                                   ("expected_schema_hash", pa.string()), ("job_status", pa.string()),
                                   ("line_count", pa.int64())]),
    "resend_lines": pa.schema([("arrival_id", pa.int64()), ("batch_id", pa.int64()), ("line_no", pa.int32()),
                               ("arrived_at", TS), ("line", pa.string())]),
}
SIG = "external_record_id|event_ts|customer_id|amount|status|payload:v1"


def write_root(root, sources, manifests, records, drops=(), incidents=(), updates=(), resends=(), resend_lines=()):
    os.makedirs(root, exist_ok=True)
    frames = {
        "feed_sources": pd.DataFrame(
            [
                dict(source_id=sid, source_name=name, source_type="api", domain="sales", owner_team="team",
                     expected_daily_records=exp, freshness_sla_minutes=60, is_active=active,
                     created_at=dt.datetime(2026, 1, 1))
                for sid, name, exp, active in sources
            ]
        ),
        "batch_manifests": pd.DataFrame(
            [
                dict(batch_id=bid, source_id=sid, batch_date=d, received_at=rec, schema_version="v1",
                     schema_hash=SIG, expected_schema_hash=SIG, job_status=status, error_message=None, file_format=fmt)
                for bid, sid, d, rec, status, fmt in manifests
            ]
        ),
        "batch_records": pd.DataFrame(
            [
                dict(batch_id=bid, source_id=sid, batch_date=d, external_record_id=rid, event_ts=ts,
                     customer_id="c", amount=1.5, status="new", payload=payload)
                for bid, sid, d, rid, ts, payload in records
            ],
            columns=["batch_id", "source_id", "batch_date", "external_record_id", "event_ts", "customer_id", "amount",
                     "status", "payload"],
        ),
        "record_drops": pd.DataFrame(list(drops), columns=["batch_id", "line_no", "line"]),
        "incident_state": pd.DataFrame(
            list(incidents),
            columns=["incident_id", "source_id", "batch_date", "metric_name", "metric_value", "threshold_value",
                     "severity", "status", "title", "details", "opened_at", "resolved_at"],
        ),
        "source_updates": pd.DataFrame(
            list(updates),
            columns=["update_id", "source_name", "source_type", "domain", "owner_team", "expected_daily_records",
                     "freshness_sla_minutes", "updated_at"],
        ),
        "resend_manifests": pd.DataFrame(
            [
                dict(batch_id=bid, source_id=sid, batch_date=d, received_at=rec, schema_version="v1",
                     schema_hash=SIG, expected_schema_hash=SIG, job_status="success", line_count=count)
                for bid, sid, d, rec, count in resends
            ],
            columns=[f.name for f in SCHEMAS["resend_manifests"]],
        ),
        "resend_lines": pd.DataFrame(list(resend_lines), columns=[f.name for f in SCHEMAS["resend_lines"]]),
    }
    for name, frame in frames.items():
        table = pa.Table.from_pandas(frame[[f.name for f in SCHEMAS[name]]], schema=SCHEMAS[name], preserve_index=False)
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))
    return root


def line(rid, ts="2026-05-01T10:00:00Z", amount=1.5, payload=None):
    return json.dumps({"external_record_id": rid, "event_ts": ts, "customer_id": "c", "amount": amount,
                       "status": "new", "payload": payload if payload is not None else {"ref": "r"}})
