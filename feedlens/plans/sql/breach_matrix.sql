-- Raised incidents and distinct sources per metric and severity.
SELECT metric_name, severity, count(*)::bigint AS incidents, count(DISTINCT source_id)::bigint AS sources
FROM incidents_raised GROUP BY metric_name, severity
