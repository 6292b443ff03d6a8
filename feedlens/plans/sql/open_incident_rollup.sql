-- Unresolved stored incidents per source, and the critical ones among them.
SELECT source_id, count(*)::bigint AS open_incidents,
       (count(*) FILTER (WHERE severity = 'critical'))::bigint AS critical_incidents
FROM incident_state WHERE status IN ('open', 'acknowledged') GROUP BY source_id
