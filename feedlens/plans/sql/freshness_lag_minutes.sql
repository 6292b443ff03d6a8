-- The freshness_lag_minutes of the current parquet delivery of every batch key.
SELECT source_id, batch_date, freshness_lag_minutes FROM measures
