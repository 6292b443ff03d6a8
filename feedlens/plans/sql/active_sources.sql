-- Active registry rows numbered by source id.
SELECT row_number() OVER (ORDER BY source_id)::int AS position, source_id, source_name, source_type, domain, owner_team,
       expected_daily_records, freshness_sla_minutes
FROM feed_sources WHERE is_active
