-- Severity and crossed threshold of each numeric metric of each batch (default thresholds).
WITH v AS (
    SELECT source_id, batch_date, 'completeness_rate' AS metric_name, completeness_rate AS value, completeness_rate AS cmp,
           0.95 AS warn, 0.85 AS crit, true AS below FROM metrics
    UNION ALL SELECT source_id, batch_date, 'freshness_lag_minutes', freshness_lag_minutes, freshness_lag_minutes, 180, 720, false FROM metrics
    UNION ALL SELECT source_id, batch_date, 'duplicate_rate', duplicate_rate, duplicate_rate, 0.02, 0.10, false FROM metrics
    UNION ALL SELECT source_id, batch_date, 'null_rate', null_rate, null_rate, 0.03, 0.15, false FROM metrics
    UNION ALL SELECT source_id, batch_date, 'record_count_delta', record_count_delta, abs(record_count_delta), 0.35, 0.70, false FROM metrics
)
SELECT source_id, batch_date, metric_name, value::double AS metric_value,
       (CASE WHEN below AND cmp < crit THEN crit WHEN below AND cmp < warn THEN warn
             WHEN NOT below AND cmp > crit THEN crit WHEN NOT below AND cmp > warn THEN warn END)::double AS threshold_value,
       CASE WHEN below AND cmp < crit THEN 'critical' WHEN below AND cmp < warn THEN 'warning'
            WHEN NOT below AND cmp > crit THEN 'critical' WHEN NOT below AND cmp > warn THEN 'warning' END AS severity
FROM v
