-- Thresholds from each source's history before 2026-05-31, and what they and the shared ones raise from then on.
WITH rated AS (
    SELECT source_id, metric_name, severity, batch_date >= DATE '2026-05-31' AS judged,
           CASE metric_name WHEN 'record_count_delta' THEN abs(metric_value)
                            WHEN 'completeness_rate' THEN -metric_value ELSE metric_value END AS bad
    FROM thresholds_rated
),
history AS (
    SELECT source_id, metric_name, list(bad ORDER BY bad) AS past FROM rated WHERE NOT judged GROUP BY ALL
),
limits AS (
    SELECT source_id, metric_name, past[(len(past) * 95 + 99) // 100] AS warn, past[(len(past) * 99 + 99) // 100] AS crit FROM history
)
SELECT l.source_id, l.metric_name,
       CASE l.metric_name WHEN 'completeness_rate' THEN -warn ELSE warn END AS own_warning,
       CASE l.metric_name WHEN 'completeness_rate' THEN -crit ELSE crit END AS own_critical,
       count(r.bad) AS judged,
       count(*) FILTER (r.severity = 'warning') AS shared_warnings,
       count(*) FILTER (r.severity = 'critical') AS shared_criticals,
       count(*) FILTER (r.bad > warn AND r.bad <= crit) AS own_warnings,
       count(*) FILTER (r.bad > crit) AS own_criticals
FROM limits l LEFT JOIN rated r ON r.source_id = l.source_id AND r.metric_name = l.metric_name AND r.judged
GROUP BY l.source_id, l.metric_name, warn, crit
