-- Every batch key with its latest delivery in any format, delivery count and first arrival.
WITH d AS (SELECT DISTINCT * FROM batch_manifests),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_id, batch_date ORDER BY received_at DESC, batch_id DESC) AS rn,
           count(DISTINCT batch_id) OVER (PARTITION BY source_id, batch_date) AS deliveries,
           min(received_at) OVER (PARTITION BY source_id, batch_date) AS first_received_at
    FROM d
)
SELECT source_id, batch_date, batch_id, received_at, file_format, job_status, deliveries::bigint AS deliveries,
       first_received_at
FROM ranked WHERE rn = 1
