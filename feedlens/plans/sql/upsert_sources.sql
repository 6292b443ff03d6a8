-- The registry after merging the latest update per source name.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY updated_at DESC, update_id DESC) AS rn
                   FROM source_updates) WHERE rn = 1
),
merged AS (
    SELECT s.source_id, s.source_name,
           coalesce(u.source_type, s.source_type) AS source_type, coalesce(u.domain, s.domain) AS domain,
           coalesce(u.owner_team, s.owner_team) AS owner_team,
           coalesce(u.expected_daily_records, s.expected_daily_records) AS expected_daily_records,
           coalesce(u.freshness_sla_minutes, s.freshness_sla_minutes) AS freshness_sla_minutes,
           CASE WHEN u.source_name IS NOT NULL THEN true ELSE s.is_active END AS is_active, s.created_at
    FROM feed_sources s LEFT JOIN latest u ON u.source_name = s.source_name
),
added AS (
    SELECT (SELECT coalesce(max(source_id), 0) FROM feed_sources) + row_number() OVER (ORDER BY u.source_name) AS source_id,
           u.source_name, u.source_type, u.domain, u.owner_team, u.expected_daily_records, u.freshness_sla_minutes,
           true AS is_active, TIMESTAMP '2026-07-10 00:00:00' AS created_at
    FROM latest u WHERE u.source_name NOT IN (SELECT source_name FROM feed_sources WHERE source_name IS NOT NULL)
)
SELECT * FROM merged UNION ALL SELECT source_id::bigint, source_name, source_type, domain, owner_team,
       expected_daily_records, freshness_sla_minutes, is_active, created_at FROM added
