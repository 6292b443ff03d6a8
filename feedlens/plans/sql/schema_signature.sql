-- Signature derived from each parquet delivery's unexpected payload keys, against the declared one.
WITH deliveries AS (
    SELECT DISTINCT ON (batch_id) batch_id, source_id, batch_date, schema_hash
    FROM batch_manifests WHERE file_format = 'parquet'
),
keys AS (
    SELECT DISTINCT batch_id, unnest(json_keys(payload)) AS k
    FROM batch_records WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
extra AS (
    SELECT batch_id, string_agg('|' || k, '' ORDER BY k COLLATE "C") AS suffix FROM keys
    WHERE k NOT IN ('source_type', 'domain', 'row_number', 'ref', 'channel', 'note', 'raw_line')
    GROUP BY batch_id
)
SELECT d.batch_id, d.source_id, d.batch_date,
       'external_record_id|event_ts|customer_id|amount|status|payload:v1' || coalesce(e.suffix, '') AS derived_hash,
       d.schema_hash AS declared_hash,
       ('external_record_id|event_ts|customer_id|amount|status|payload:v1' || coalesce(e.suffix, '')) = d.schema_hash AS matches
FROM deliveries d LEFT JOIN extra e ON e.batch_id = d.batch_id
