-- Stored incidents after merging the incidents raised on every current batch.
SELECT CASE WHEN o.incident_id IS NOT NULL THEN o.incident_id
            ELSE md5(n.source_id::varchar || '|' || strftime(n.batch_date, '%Y-%m-%d') || '|' || n.metric_name) END AS incident_id,
       coalesce(o.source_id, n.source_id) AS source_id, coalesce(o.batch_date, n.batch_date) AS batch_date,
       coalesce(o.metric_name, n.metric_name) AS metric_name,
       CASE WHEN n.severity IS NOT NULL THEN n.metric_value ELSE o.metric_value END::double AS metric_value,
       CASE WHEN n.severity IS NOT NULL THEN n.threshold_value ELSE o.threshold_value END::double AS threshold_value,
       CASE WHEN n.severity IS NOT NULL THEN n.severity ELSE o.severity END AS severity,
       CASE WHEN o.incident_id IS NULL THEN 'open' WHEN n.severity IS NOT NULL AND o.status = 'resolved' THEN 'open'
            ELSE o.status END AS status,
       CASE WHEN n.severity IS NOT NULL THEN n.title ELSE o.title END AS title,
       CASE WHEN n.severity IS NOT NULL THEN n.details ELSE o.details END AS details,
       CASE WHEN o.incident_id IS NOT NULL THEN o.opened_at ELSE TIMESTAMP '2026-07-10 00:00:00' END AS opened_at,
       o.resolved_at
FROM incident_state o
FULL OUTER JOIN incidents_raised n
  ON o.source_id = n.source_id AND o.batch_date = n.batch_date AND o.metric_name = n.metric_name
