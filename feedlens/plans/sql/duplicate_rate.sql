-- The duplicate_rate of the current parquet delivery of every batch key.
SELECT source_id, batch_date, duplicate_rate FROM measures
