-- Final streamed metrics: the batch metrics without their calculation time.
SELECT source_id, batch_date, completeness_rate, freshness_lag_minutes, duplicate_rate, null_rate, record_count_delta,
       schema_drift_flag, failed_jobs_count, total_records
FROM metrics
