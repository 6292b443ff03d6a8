-- The newest metrics row of each source.
SELECT source_id, batch_date, completeness_rate, freshness_lag_minutes, duplicate_rate, null_rate,
       record_count_delta, schema_drift_flag, failed_jobs_count, total_records, calculated_at
FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY batch_date DESC, calculated_at DESC) AS rn
      FROM metrics)
WHERE rn = 1
