-- A critical for every batch of a registered source whose job failed.
SELECT source_id, batch_date, 'failed_jobs_count' AS metric_name, failed_jobs_count::double AS metric_value,
       0.0::double AS threshold_value, 'critical' AS severity
FROM metrics WHERE failed_jobs_count > 0
