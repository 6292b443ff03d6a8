-- The null_rate of the current parquet delivery of every batch key.
SELECT source_id, batch_date, null_rate FROM measures
