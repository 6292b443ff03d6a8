-- Distance of each batch's amounts (Kolmogorov-Smirnov) and statuses (total variation) from the 28 days before.
WITH present AS (
    SELECT m.source_id, m.batch_date, r.amount, r.status
    FROM (SELECT DISTINCT source_id, batch_date,
                 last_value(batch_id) OVER (PARTITION BY source_id, batch_date ORDER BY received_at, batch_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS batch_id
          FROM batch_manifests WHERE file_format = 'parquet') m
    JOIN feed_sources USING (source_id)
    JOIN batch_records r ON r.batch_id = m.batch_id
),
counted AS (
    SELECT source_id, batch_date, 'amount' AS field, amount AS x, NULL AS code, count(*) AS n
    FROM present WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL
    UNION ALL
    SELECT source_id, batch_date, 'status', NULL, status, count(*) FROM present WHERE status IS NOT NULL GROUP BY ALL
),
sides AS (
    SELECT source_id, batch_date, field, x, code, n AS own, 0 AS earlier FROM counted
    UNION ALL
    SELECT b.source_id, b.batch_date, b.field, c.x, c.code, 0, c.n
    FROM (SELECT DISTINCT source_id, batch_date, field FROM counted) b
    JOIN counted c ON c.source_id = b.source_id AND c.field = b.field
                  AND c.batch_date BETWEEN b.batch_date - 28 AND b.batch_date - 1
),
per_value AS (
    SELECT source_id, batch_date, field, x, code, sum(own) AS own, sum(earlier) AS earlier FROM sides GROUP BY ALL
),
running AS (
    SELECT *, sum(own) OVER batch AS batch_values, sum(earlier) OVER batch AS earlier_values,
           sum(own) OVER upto AS own_upto, sum(earlier) OVER upto AS earlier_upto
    FROM per_value
    WINDOW batch AS (PARTITION BY source_id, batch_date, field), upto AS (PARTITION BY source_id, batch_date, field ORDER BY x)
)
SELECT source_id, batch_date, field, running.batch_values::bigint AS batch_values, running.earlier_values::bigint AS earlier_values,
       CASE field WHEN 'amount' THEN max(abs(own_upto / batch_values - earlier_upto / earlier_values))
                  ELSE sum(abs(own / batch_values - earlier / earlier_values)) / 2 END AS distance
FROM running WHERE earlier_values > 0 GROUP BY source_id, batch_date, field, running.batch_values, running.earlier_values
