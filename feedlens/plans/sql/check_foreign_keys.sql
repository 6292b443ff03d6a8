-- Child values without a parent row, with the number of child rows carrying each.
SELECT 'batch_records.batch_id' AS child, batch_id AS value, count(*)::bigint AS child_rows FROM batch_records
WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM batch_manifests WHERE batch_id IS NOT NULL) GROUP BY batch_id
UNION ALL
SELECT 'record_drops.batch_id', batch_id, count(*) FROM record_drops
WHERE batch_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM batch_manifests WHERE batch_id IS NOT NULL) GROUP BY batch_id
UNION ALL
SELECT 'batch_manifests.source_id', source_id, count(*) FROM batch_manifests
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY source_id
UNION ALL
SELECT 'incident_state.source_id', source_id, count(*) FROM incident_state
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY source_id
UNION ALL
SELECT 'batch_records.source_id', source_id, count(*) FROM batch_records
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM feed_sources WHERE source_id IS NOT NULL) GROUP BY source_id
