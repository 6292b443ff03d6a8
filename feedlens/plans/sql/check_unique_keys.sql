-- Key values that occur more than once where uniqueness is required.
SELECT 'feed_sources' AS table_name, 'source_id' AS key_columns, source_id::varchar AS key_value, count(*)::bigint AS occurrences
FROM feed_sources WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1
UNION ALL
SELECT 'feed_sources', 'source_name', source_name, count(*) FROM feed_sources WHERE source_name IS NOT NULL GROUP BY source_name HAVING count(*) > 1
UNION ALL
SELECT 'batch_manifests', 'batch_id', batch_id::varchar, count(*) FROM batch_manifests WHERE batch_id IS NOT NULL GROUP BY batch_id HAVING count(*) > 1
UNION ALL
SELECT 'batch_manifests', 'source_id,batch_date', source_id::varchar || '|' || strftime(batch_date, '%Y-%m-%d'), count(DISTINCT batch_id)
FROM batch_manifests WHERE file_format = 'parquet' AND source_id IS NOT NULL AND batch_date IS NOT NULL
GROUP BY source_id, batch_date HAVING count(DISTINCT batch_id) > 1
UNION ALL
SELECT 'incident_state', 'incident_id', incident_id, count(*) FROM incident_state WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1
UNION ALL
SELECT 'incident_state', 'source_id,batch_date,metric_name',
       source_id::varchar || '|' || strftime(batch_date, '%Y-%m-%d') || '|' || metric_name, count(*)
FROM incident_state WHERE source_id IS NOT NULL AND batch_date IS NOT NULL AND metric_name IS NOT NULL
GROUP BY source_id, batch_date, metric_name HAVING count(*) > 1
UNION ALL
SELECT 'source_updates', 'source_name', source_name, count(*) FROM source_updates WHERE source_name IS NOT NULL GROUP BY source_name HAVING count(*) > 1
