-- Record measures of the current parquet delivery of every batch key, registry not consulted.
-- Rounding uses printf, which rounds the exact binary value half to even.
WITH deliveries AS (
    SELECT DISTINCT * FROM batch_manifests WHERE file_format = 'parquet'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY source_id, batch_date ORDER BY received_at DESC, batch_id DESC) AS rn
    FROM deliveries
),
batches AS (SELECT * FROM ranked WHERE rn = 1),
per_batch AS (
    SELECT batch_id,
           count(*) AS n,
           sum((external_record_id IS NULL)::int + (event_ts IS NULL)::int + (customer_id IS NULL)::int) AS miss_c,
           sum((external_record_id IS NULL)::int + (event_ts IS NULL)::int + (customer_id IS NULL)::int
               + (amount IS NULL OR isnan(amount))::int + (status IS NULL)::int) AS miss_m,
           count(external_record_id) - count(DISTINCT external_record_id) AS dups,
           max(event_ts) AS newest
    FROM batch_records GROUP BY batch_id
),
joined AS (
    SELECT b.source_id, b.batch_date, b.received_at, b.schema_hash, b.expected_schema_hash, b.job_status,
           coalesce(p.n, 0) AS n, p.miss_c, p.miss_m, p.dups, p.newest
    FROM batches b
    LEFT JOIN per_batch p ON p.batch_id = b.batch_id
)
SELECT source_id, batch_date,
       CASE WHEN n = 0 THEN 0.0 ELSE printf('%.4f', greatest(0.0, least(1.0, 1.0 - miss_c::double / (3 * n)::double)))::double END AS completeness_rate,
       CASE WHEN newest IS NULL THEN 99999.0
            ELSE printf('%.2f', greatest(0.0, (epoch_us(received_at) - epoch_us(newest))::double / 1e6 / 60.0))::double END AS freshness_lag_minutes,
       CASE WHEN n = 0 THEN 0.0 ELSE printf('%.4f', greatest(0.0, dups::double / n::double))::double END AS duplicate_rate,
       CASE WHEN n = 0 THEN 1.0 ELSE printf('%.4f', greatest(0.0, miss_m::double / (5 * n)::double))::double END AS null_rate,
       schema_hash IS DISTINCT FROM expected_schema_hash AS schema_drift_flag,
       CASE WHEN job_status = 'failed' THEN 1 ELSE 0 END AS failed_jobs_count,
       n::bigint AS total_records
FROM joined
