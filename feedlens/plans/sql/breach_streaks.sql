-- Runs of consecutive days on which a source breached the same metric.
WITH runs AS (
    SELECT source_id, metric_name, batch_date, severity,
           (batch_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY source_id, metric_name ORDER BY batch_date) AS grp
    FROM incidents_raised
)
SELECT source_id, metric_name, min(batch_date) AS first_date, max(batch_date) AS last_date,
       count(*)::int AS days, (count(*) FILTER (WHERE severity = 'critical'))::int AS critical_days
FROM runs GROUP BY source_id, metric_name, grp
