-- Records of the current parquet delivery of every batch key, amounts at two decimals.
WITH d AS (SELECT DISTINCT * FROM batch_manifests WHERE file_format = 'parquet'),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, batch_date ORDER BY received_at DESC, batch_id DESC) AS rn FROM d)
    WHERE rn = 1
)
SELECT r.batch_id, r.source_id, r.batch_date, r.external_record_id, r.event_ts, r.customer_id,
       CASE WHEN isnan(r.amount) THEN NULL ELSE r.amount::decimal(12, 2) END AS amount, r.status, r.payload
FROM batch_records r WHERE r.batch_id IN (SELECT batch_id FROM latest)
