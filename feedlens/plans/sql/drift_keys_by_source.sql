-- Unexpected payload keys per source with their date range and undeclared deliveries.
WITH deliveries AS (
    SELECT DISTINCT ON (batch_id) batch_id, source_id, batch_date, schema_hash
    FROM batch_manifests WHERE file_format = 'parquet'
),
keys AS (
    SELECT DISTINCT batch_id, unnest(json_keys(payload)) AS k
    FROM batch_records WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT d.source_id, k.k AS payload_key, min(d.batch_date) AS first_date, max(d.batch_date) AS last_date,
       count(DISTINCT d.batch_id)::bigint AS batches,
       count(DISTINCT d.batch_id) FILTER (WHERE NOT contains(d.schema_hash, '|' || k.k))::bigint AS undeclared_batches
FROM keys k JOIN deliveries d ON d.batch_id = k.batch_id
WHERE k.k NOT IN ('source_type', 'domain', 'row_number', 'ref', 'channel', 'note', 'raw_line')
GROUP BY d.source_id, k.k
