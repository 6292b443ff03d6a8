-- Records with missing values or repeated ids, for each incident that such records cause.
WITH current_batches AS (
    SELECT source_id, batch_date, max_by(batch_id, (received_at, batch_id)) AS batch_id
    FROM batch_manifests WHERE file_format = 'parquet' GROUP BY ALL
),
rows AS (
    SELECT b.source_id, b.batch_date, r.external_record_id, r.event_ts, r.customer_id, r.status,
           CASE WHEN isnan(r.amount) THEN NULL ELSE CAST(r.amount AS decimal(12, 2)) END AS amount,
           count(r.external_record_id) OVER (PARTITION BY r.batch_id, r.external_record_id) AS uses
    FROM batch_records r JOIN current_batches b USING (batch_id)
)
SELECT i.source_id, i.batch_date, i.metric_name, external_record_id, event_ts, customer_id, amount, r.status, count(*) AS copies
FROM incidents_raised i JOIN rows r ON r.source_id = i.source_id AND r.batch_date = i.batch_date
WHERE CASE i.metric_name
          WHEN 'completeness_rate' THEN external_record_id IS NULL OR event_ts IS NULL OR customer_id IS NULL
          WHEN 'null_rate' THEN external_record_id IS NULL OR event_ts IS NULL OR customer_id IS NULL OR amount IS NULL OR r.status IS NULL
          WHEN 'duplicate_rate' THEN uses > 1
          ELSE false END
GROUP BY ALL
