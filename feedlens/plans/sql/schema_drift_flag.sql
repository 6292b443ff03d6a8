-- The schema_drift_flag of the current parquet delivery of every batch key.
SELECT source_id, batch_date, schema_drift_flag FROM measures
