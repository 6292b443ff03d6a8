-- The latest JSON-line redelivery of every batch key and whether all its lines are valid.
WITH d AS (SELECT DISTINCT * FROM batch_manifests WHERE file_format = 'jsonl'),
latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_id, batch_date ORDER BY received_at DESC, batch_id DESC) AS rn FROM d)
    WHERE rn = 1
),
fails AS (SELECT batch_id, count(*) AS n, count(DISTINCT line_no) AS invalid FROM line_failures GROUP BY batch_id),
lines AS (SELECT batch_id, count(*) AS n FROM record_drops WHERE NOT regexp_matches(line, '^\s*$') GROUP BY batch_id)
SELECT l.*, coalesce(f.n, 0) = 0 AS accepted, coalesce(f.invalid, 0)::bigint AS invalid_lines,
       coalesce(n.n, 0)::bigint AS lines
FROM latest l LEFT JOIN fails f ON f.batch_id = l.batch_id LEFT JOIN lines n ON n.batch_id = l.batch_id
