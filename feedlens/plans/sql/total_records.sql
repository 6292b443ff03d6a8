-- The total_records of the current parquet delivery of every batch key.
SELECT source_id, batch_date, total_records FROM measures
