-- Stored batches after valid redeliveries replaced the current parquet delivery of their key.
WITH d AS (SELECT DISTINCT * FROM batch_manifests WHERE file_format = 'parquet'),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, batch_date ORDER BY received_at DESC, batch_id DESC) AS rn FROM d)
    WHERE rn = 1
),
counts AS (SELECT batch_id, count(*) AS n FROM batch_records GROUP BY batch_id),
stored AS (
    SELECT l.source_id, l.batch_date, l.batch_id, l.received_at, l.schema_version, l.schema_hash, l.expected_schema_hash,
           coalesce(c.n, 0)::bigint AS row_count
    FROM latest l LEFT JOIN counts c ON c.batch_id = l.batch_id
),
valid AS (SELECT * FROM redeliveries WHERE accepted)
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.source_id = s.source_id AND v.batch_date = s.batch_date)
UNION ALL
SELECT source_id, batch_date, batch_id, received_at, schema_version, schema_hash, expected_schema_hash, lines::bigint
FROM valid
