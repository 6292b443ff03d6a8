-- Signed relative volume change of every batch of a registered source.
SELECT source_id, batch_date, record_count_delta FROM metrics
