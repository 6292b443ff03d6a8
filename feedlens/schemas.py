"""Names, schemas and constants shared by the monitor's operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Key of a batch: all records of one source for one business date.
BATCH_KEY = ["source_id", "batch_date"]

# Default clock of the reporting jobs (calculated_at, opened_at, created_at).
DEFAULT_AS_OF = dt.datetime(2026, 7, 10, 0, 0, 0)

# Contract signature of the record layout; a drifted batch appends "|key" per unexpected payload key.
EXPECTED_SIGNATURE = "external_record_id|event_ts|customer_id|amount|status|payload:v1"

# Payload keys that belong to the contract; any other top-level key is drift.
KNOWN_PAYLOAD_KEYS = ("source_type", "domain", "row_number", "ref", "channel", "note", "raw_line")

# Record fields whose absence makes a record incomplete, and the wider set measured for nulls.
CRITICAL_COLUMNS = ("external_record_id", "event_ts", "customer_id")
MEASURED_COLUMNS = ("external_record_id", "event_ts", "customer_id", "amount", "status")

# The six top-level keys of a raw record line.
RECORD_FIELDS = ("external_record_id", "event_ts", "customer_id", "amount", "status", "payload")

# Freshness reported for a batch without any usable event time.
NO_EVENT_LAG = 99999.0

# The seven metric columns, in report order.
METRIC_COLUMNS = (
    "completeness_rate",
    "freshness_lag_minutes",
    "duplicate_rate",
    "null_rate",
    "record_count_delta",
    "schema_drift_flag",
    "failed_jobs_count",
)

# Metric columns as stored in the metrics table, in order.
METRICS_TABLE_COLUMNS = (
    "source_id",
    "batch_date",
    *METRIC_COLUMNS,
    "total_records",
    "calculated_at",
)

# Unresolved incident statuses.
UNRESOLVED = ("open", "acknowledged")

INCIDENT_COLUMNS = (
    "incident_id",
    "source_id",
    "batch_date",
    "metric_name",
    "metric_value",
    "threshold_value",
    "severity",
    "status",
    "title",
    "details",
    "opened_at",
    "resolved_at",
)

RECORD_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("external_record_id", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Input record columns as delivered in parquet batches.
RECORD_INPUT_COLUMNS = (
    "batch_id",
    "source_id",
    "batch_date",
    "external_record_id",
    "event_ts",
    "customer_id",
    "amount",
    "status",
    "payload",
)

# Declared column types of the input tables; readers cast to them so every job sees the same types.
INPUT_SCHEMAS = {
    "feed_sources": (
        "source_id bigint, source_name string, source_type string, domain string, owner_team string, "
        "expected_daily_records bigint, freshness_sla_minutes int, is_active boolean, created_at timestamp"
    ),
    "source_updates": (
        "update_id bigint, source_name string, source_type string, domain string, owner_team string, "
        "expected_daily_records bigint, freshness_sla_minutes int, updated_at timestamp"
    ),
    "batch_manifests": (
        "batch_id bigint, source_id bigint, batch_date date, received_at timestamp, schema_version string, "
        "schema_hash string, expected_schema_hash string, job_status string, error_message string, file_format string"
    ),
    "batch_records": (
        "batch_id bigint, source_id bigint, batch_date date, external_record_id string, event_ts timestamp, "
        "customer_id string, amount double, status string, payload string"
    ),
    "record_drops": "batch_id bigint, line_no int, line string",
    "resend_manifests": (
        "batch_id bigint, source_id bigint, batch_date date, received_at timestamp, schema_version string, "
        "schema_hash string, expected_schema_hash string, job_status string, line_count bigint"
    ),
    "resend_lines": "arrival_id bigint, batch_id bigint, line_no int, arrived_at timestamp, line string",
    "incident_state": (
        "incident_id string, source_id bigint, batch_date date, metric_name string, metric_value double, "
        "threshold_value double, severity string, status string, title string, details string, "
        "opened_at timestamp, resolved_at timestamp"
    ),
}
