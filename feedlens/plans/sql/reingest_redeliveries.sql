-- One outcome row per redelivered batch key.
SELECT source_id, batch_date, batch_id, accepted, invalid_lines,
       CASE WHEN accepted THEN lines ELSE 0 END::bigint AS total_records
FROM redeliveries
