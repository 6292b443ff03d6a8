-- Typed records of every non-blank JSON-object line of the raw deliveries.
WITH objects AS (
    SELECT batch_id, line_no, line FROM record_drops
    WHERE NOT regexp_matches(line, '^\s*$') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
),
raw AS (
    SELECT batch_id, line_no,
           CASE WHEN json_type(line, '$.external_record_id') = 'VARCHAR' THEN json_extract_string(line, '$.external_record_id')
                WHEN json_type(line, '$.external_record_id') <> 'NULL' THEN json_extract(line, '$.external_record_id')::varchar END AS external_record_id,
           json_extract_string(line, '$.event_ts') AS event_ts,
           CASE WHEN json_type(line, '$.customer_id') = 'VARCHAR' THEN json_extract_string(line, '$.customer_id')
                WHEN json_type(line, '$.customer_id') <> 'NULL' THEN json_extract(line, '$.customer_id')::varchar END AS customer_id,
           json_extract_string(line, '$.amount') AS amount,
           CASE WHEN json_type(line, '$.status') = 'VARCHAR' THEN json_extract_string(line, '$.status')
                WHEN json_type(line, '$.status') <> 'NULL' THEN json_extract(line, '$.status')::varchar END AS status,
           CASE WHEN json_type(line, '$.payload') IN ('NULL') THEN NULL ELSE json_extract(line, '$.payload')::varchar END AS payload
    FROM objects
)
SELECT batch_id, line_no::int AS line_no, external_record_id,
       CASE WHEN regexp_full_match(event_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
            THEN (try_cast(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS event_ts,
       customer_id,
       CASE WHEN amount = 'NaN' THEN NULL ELSE try_cast(amount AS DECIMAL(12, 2)) END AS amount,
       status, payload
FROM raw
