-- Unresolved incidents of registered sources per owning team and severity.
SELECT s.owner_team, i.severity, count(*)::bigint AS unresolved,
       (count(*) FILTER (WHERE i.status = 'acknowledged'))::bigint AS acknowledged,
       count(DISTINCT i.source_id)::bigint AS sources, min(i.opened_at) AS oldest_opened_at
FROM incident_state i JOIN feed_sources s ON s.source_id = i.source_id
WHERE i.status IN ('open', 'acknowledged')
GROUP BY s.owner_team, i.severity
