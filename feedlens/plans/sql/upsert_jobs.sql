-- One job row per batch key from its current parquet delivery.
WITH d AS (SELECT DISTINCT * FROM batch_manifests WHERE file_format = 'parquet'),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, batch_date ORDER BY received_at DESC, batch_id DESC) AS rn FROM d)
    WHERE rn = 1
),
counts AS (SELECT batch_id, count(*) AS n FROM batch_records GROUP BY batch_id)
SELECT l.source_id, l.batch_date, (l.batch_date + INTERVAL 1 DAY + INTERVAL 6 HOUR)::timestamp AS started_at,
       l.received_at AS finished_at, l.job_status AS status, l.error_message, coalesce(c.n, 0)::bigint AS inserted_records
FROM latest l LEFT JOIN counts c ON c.batch_id = l.batch_id
