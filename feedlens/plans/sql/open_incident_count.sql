-- Unresolved incidents of every source with a colour band.
SELECT n AS open_incidents, CASE WHEN n = 0 THEN 'green' WHEN n <= 2 THEN 'orange' ELSE 'red' END AS band
FROM (SELECT (count(*) FILTER (WHERE status IN ('open', 'acknowledged')))::bigint AS n FROM incident_state)
