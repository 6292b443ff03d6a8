-- Stored metrics after a run over active sources for the 60 days from 2026-05-01.
SELECT m.* FROM metrics m JOIN feed_sources s ON s.source_id = m.source_id
WHERE s.is_active AND m.batch_date >= DATE '2026-05-01' AND m.batch_date < DATE '2026-06-30'
