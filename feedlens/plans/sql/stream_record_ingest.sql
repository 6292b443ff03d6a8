-- Every record whose delivery has a manifest, amounts at two decimals.
SELECT r.batch_id, r.source_id, r.batch_date, r.external_record_id, r.event_ts, r.customer_id,
       CASE WHEN isnan(r.amount) THEN NULL ELSE r.amount::decimal(12, 2) END AS amount, r.status, r.payload
FROM batch_records r WHERE r.batch_id IN (SELECT batch_id FROM batch_manifests)
