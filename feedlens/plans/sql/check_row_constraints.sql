-- Rows of the registry, manifests and stored incidents breaking a not-null, range or allowed-value rule.
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'source_id' AS "column", 'not_null' AS rule FROM feed_sources WHERE source_id IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'source_name' AS "column", 'not_null' AS rule FROM feed_sources WHERE source_name IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'source_type' AS "column", 'not_null' AS rule FROM feed_sources WHERE source_type IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'domain' AS "column", 'not_null' AS rule FROM feed_sources WHERE domain IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'owner_team' AS "column", 'not_null' AS rule FROM feed_sources WHERE owner_team IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'expected_daily_records' AS "column", 'not_null' AS rule FROM feed_sources WHERE expected_daily_records IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'freshness_sla_minutes' AS "column", 'not_null' AS rule FROM feed_sources WHERE freshness_sla_minutes IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'is_active' AS "column", 'not_null' AS rule FROM feed_sources WHERE is_active IS NULL
UNION ALL
SELECT 'feed_sources' AS table_name, source_id::varchar AS row_id, 'created_at' AS "column", 'not_null' AS rule FROM feed_sources WHERE created_at IS NULL
UNION ALL
SELECT 'feed_sources', source_id::varchar, 'expected_daily_records', 'range' FROM feed_sources WHERE NOT (expected_daily_records > 0)
UNION ALL
SELECT 'feed_sources', source_id::varchar, 'freshness_sla_minutes', 'range' FROM feed_sources WHERE NOT (freshness_sla_minutes > 0)
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'batch_id' AS "column", 'not_null' AS rule FROM batch_manifests WHERE batch_id IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'source_id' AS "column", 'not_null' AS rule FROM batch_manifests WHERE source_id IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'batch_date' AS "column", 'not_null' AS rule FROM batch_manifests WHERE batch_date IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'received_at' AS "column", 'not_null' AS rule FROM batch_manifests WHERE received_at IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'schema_version' AS "column", 'not_null' AS rule FROM batch_manifests WHERE schema_version IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'schema_hash' AS "column", 'not_null' AS rule FROM batch_manifests WHERE schema_hash IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'expected_schema_hash' AS "column", 'not_null' AS rule FROM batch_manifests WHERE expected_schema_hash IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'job_status' AS "column", 'not_null' AS rule FROM batch_manifests WHERE job_status IS NULL
UNION ALL
SELECT 'batch_manifests' AS table_name, batch_id::varchar AS row_id, 'file_format' AS "column", 'not_null' AS rule FROM batch_manifests WHERE file_format IS NULL
UNION ALL
SELECT 'batch_manifests', batch_id::varchar, 'job_status', 'allowed' FROM batch_manifests WHERE NOT (job_status IN ('success', 'failed'))
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'incident_id' AS "column", 'not_null' AS rule FROM incident_state WHERE incident_id IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'source_id' AS "column", 'not_null' AS rule FROM incident_state WHERE source_id IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'batch_date' AS "column", 'not_null' AS rule FROM incident_state WHERE batch_date IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'metric_name' AS "column", 'not_null' AS rule FROM incident_state WHERE metric_name IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'severity' AS "column", 'not_null' AS rule FROM incident_state WHERE severity IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'status' AS "column", 'not_null' AS rule FROM incident_state WHERE status IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'title' AS "column", 'not_null' AS rule FROM incident_state WHERE title IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'details' AS "column", 'not_null' AS rule FROM incident_state WHERE details IS NULL
UNION ALL
SELECT 'incident_state' AS table_name, incident_id::varchar AS row_id, 'opened_at' AS "column", 'not_null' AS rule FROM incident_state WHERE opened_at IS NULL
UNION ALL
SELECT 'incident_state', incident_id::varchar, 'severity', 'allowed' FROM incident_state WHERE NOT (severity IN ('warning', 'critical'))
UNION ALL
SELECT 'incident_state', incident_id::varchar, 'status', 'allowed' FROM incident_state WHERE NOT (status IN ('open', 'acknowledged', 'resolved'))
