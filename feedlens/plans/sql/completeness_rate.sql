-- The completeness_rate of the current parquet delivery of every batch key.
SELECT source_id, batch_date, completeness_rate FROM measures
