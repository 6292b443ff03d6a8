-- Every contract violation of the non-blank raw record lines.
WITH lines AS (
    SELECT batch_id, line_no, line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
    FROM record_drops WHERE NOT regexp_matches(line, '^\s*$')
),
objects AS (
    SELECT batch_id, line_no, line,
           CASE WHEN is_object THEN json_keys(line) END AS keys,
           CASE WHEN is_object THEN json_type(line, '$.amount') END AS amount_type,
           CASE WHEN is_object THEN json_extract_string(line, '$.amount') END AS amount,
           CASE WHEN is_object THEN json_type(line, '$.event_ts') END AS ts_type,
           CASE WHEN is_object THEN json_extract_string(line, '$.event_ts') END AS event_ts,
           CASE WHEN is_object THEN json_type(line, '$.payload') END AS payload_type
    FROM lines WHERE is_object
)
SELECT batch_id, line_no::int AS line_no, NULL::varchar AS "column", 'not_json' AS "check", line AS value
FROM lines WHERE NOT is_object
UNION ALL
SELECT DISTINCT batch_id, NULL::int, k, 'extra_column', k
FROM (SELECT batch_id, unnest(keys) AS k FROM objects)
WHERE k NOT IN ('external_record_id', 'event_ts', 'customer_id', 'amount', 'status', 'payload')
UNION ALL
SELECT batch_id, line_no::int, 'amount', 'uncastable', amount FROM objects
WHERE amount_type IS NOT NULL AND amount_type <> 'NULL' AND amount_type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
  AND amount <> 'NaN' AND try_cast(trim(amount) AS DOUBLE) IS NULL
UNION ALL
SELECT batch_id, line_no::int, 'event_ts', 'uncastable', event_ts FROM objects
WHERE ts_type IS NOT NULL AND ts_type <> 'NULL'
  AND NOT coalesce(regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
                   AND try_cast(event_ts AS TIMESTAMPTZ) IS NOT NULL, false)
UNION ALL
SELECT batch_id, line_no::int, 'payload', 'null_payload', NULL FROM objects
WHERE payload_type IS NULL OR payload_type = 'NULL'
