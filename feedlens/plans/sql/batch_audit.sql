-- Latest delivery of every batch key of a registered source, any format, newest date first.
WITH d AS (SELECT DISTINCT * FROM batch_manifests),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, batch_date ORDER BY received_at DESC, batch_id DESC) AS rn FROM d)
    WHERE rn = 1
),
parquet_rows AS (SELECT batch_id, count(*) AS n FROM batch_records GROUP BY batch_id),
line_rows AS (SELECT batch_id, count(*) AS n FROM record_drops WHERE NOT regexp_matches(line, '^\s*$') GROUP BY batch_id),
audit AS (
    SELECT s.source_name, l.source_id, l.batch_date, l.received_at, l.schema_version,
           l.schema_hash IS DISTINCT FROM l.expected_schema_hash AS schema_drift,
           coalesce(CASE WHEN l.file_format = 'jsonl' THEN lr.n ELSE pr.n END, 0)::bigint AS row_count,
           l.job_status, l.error_message
    FROM latest l JOIN feed_sources s ON s.source_id = l.source_id
    LEFT JOIN parquet_rows pr ON pr.batch_id = l.batch_id
    LEFT JOIN line_rows lr ON lr.batch_id = l.batch_id
)
SELECT row_number() OVER (ORDER BY batch_date DESC, source_name, source_id)::int AS position, source_name, batch_date,
       received_at, schema_version, schema_drift, row_count, job_status, error_message
FROM audit
