-- Active source-days from 2026-05-01 to 2026-06-29 without any delivery.
SELECT s.source_id, s.source_name, d.batch_date::date AS batch_date
FROM feed_sources s, generate_series(DATE '2026-05-01', DATE '2026-06-29', INTERVAL 1 DAY) AS d(batch_date)
WHERE s.is_active
  AND NOT EXISTS (SELECT 1 FROM batch_manifests m WHERE m.source_id = s.source_id AND m.batch_date = d.batch_date::date)
