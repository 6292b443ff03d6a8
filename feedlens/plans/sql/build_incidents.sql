-- Incidents raised by the default thresholds on every metrics row, with text.
WITH checks AS (
    SELECT source_id, batch_date, 'completeness_rate' AS metric_name, completeness_rate AS v,
           CASE WHEN completeness_rate < 0.85 THEN 'critical' WHEN completeness_rate < 0.95 THEN 'warning' END AS severity,
           CASE WHEN completeness_rate < 0.85 THEN 0.85 WHEN completeness_rate < 0.95 THEN 0.95 END AS t FROM metrics
    UNION ALL
    SELECT source_id, batch_date, 'freshness_lag_minutes', freshness_lag_minutes,
           CASE WHEN freshness_lag_minutes > 720 THEN 'critical' WHEN freshness_lag_minutes > 180 THEN 'warning' END,
           CASE WHEN freshness_lag_minutes > 720 THEN 720.0 WHEN freshness_lag_minutes > 180 THEN 180.0 END FROM metrics
    UNION ALL
    SELECT source_id, batch_date, 'duplicate_rate', duplicate_rate,
           CASE WHEN duplicate_rate > 0.10 THEN 'critical' WHEN duplicate_rate > 0.02 THEN 'warning' END,
           CASE WHEN duplicate_rate > 0.10 THEN 0.1 WHEN duplicate_rate > 0.02 THEN 0.02 END FROM metrics
    UNION ALL
    SELECT source_id, batch_date, 'null_rate', null_rate,
           CASE WHEN null_rate > 0.15 THEN 'critical' WHEN null_rate > 0.03 THEN 'warning' END,
           CASE WHEN null_rate > 0.15 THEN 0.15 WHEN null_rate > 0.03 THEN 0.03 END FROM metrics
    UNION ALL
    SELECT source_id, batch_date, 'record_count_delta', record_count_delta,
           CASE WHEN abs(record_count_delta) > 0.70 THEN 'critical' WHEN abs(record_count_delta) > 0.35 THEN 'warning' END,
           CASE WHEN abs(record_count_delta) > 0.70 THEN 0.7 WHEN abs(record_count_delta) > 0.35 THEN 0.35 END FROM metrics
    UNION ALL
    SELECT source_id, batch_date, 'schema_drift_flag', 1.0, CASE WHEN schema_drift_flag THEN 'warning' END, 0.0 FROM metrics
    UNION ALL
    SELECT source_id, batch_date, 'failed_jobs_count', failed_jobs_count::double,
           CASE WHEN failed_jobs_count > 0 THEN 'critical' END, 0.0 FROM metrics
)
SELECT c.source_id, c.batch_date, c.metric_name, c.v::double AS metric_value, c.t::double AS threshold_value,
       c.severity, 'open' AS status,
       upper(c.severity) || ': ' || s.source_name || ' breached ' || c.metric_name AS title,
       'Source ' || s.source_name || ' breached ' || c.metric_name || ' on ' || strftime(c.batch_date, '%Y-%m-%d')
         || '. Observed value: ' || printf('%.4f', c.v) || '; threshold: ' ||
         CASE WHEN c.t = 720 THEN '720.0' WHEN c.t = 180 THEN '180.0' WHEN c.t = 0 THEN '0.0' ELSE c.t::double::varchar END || '.' AS details
FROM checks c JOIN feed_sources s ON s.source_id = c.source_id
WHERE c.severity IS NOT NULL
