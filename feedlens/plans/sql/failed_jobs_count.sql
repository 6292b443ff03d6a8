-- The failed_jobs_count of the current parquet delivery of every batch key.
SELECT source_id, batch_date, failed_jobs_count FROM measures
