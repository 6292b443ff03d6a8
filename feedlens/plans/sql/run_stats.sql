-- Jobs, stored records, metric rows and raised incidents of the default run.
WITH run AS (
    SELECT m.* FROM metrics m JOIN feed_sources s ON s.source_id = m.source_id
    WHERE s.is_active AND m.batch_date >= DATE '2026-05-01' AND m.batch_date < DATE '2026-06-30'
)
SELECT (SELECT count(*) FROM run)::bigint AS jobs, (SELECT coalesce(sum(total_records), 0) FROM run)::bigint AS records,
       (SELECT count(*) FROM run)::bigint AS metrics,
       (SELECT count(*) FROM incidents_raised i JOIN run r ON r.source_id = i.source_id AND r.batch_date = i.batch_date)::bigint AS incidents
