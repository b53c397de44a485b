WITH b AS (
    SELECT blob_name, written_at, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) AS ok,
           regexp_replace(split_part(blob_name, '/', 4), '\.json$', '') AS event_id
    FROM log_blobs
)
SELECT blob_name, true AS ok, event_id,
       json_extract_string(body, '$.run_id') AS run_id,
       json_extract_string(body, '$.tenant_id') AS tenant_id,
       json_extract_string(body, '$.event_type') AS event_type,
       json_extract_string(body, '$.component') AS component,
       json_extract_string(body, '$.details') AS details,
       json_extract_string(body, '$.status') AS status,
       json_extract_string(body, '$.message') AS message,
       CASE WHEN json_type(body, '$.duration_seconds') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER')
            THEN CAST(json_extract(body, '$.duration_seconds') AS DOUBLE) END AS duration_seconds,
       written_at AS event_time
FROM (SELECT * FROM b WHERE ok)
UNION ALL
SELECT blob_name, false, event_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, written_at
FROM b WHERE NOT ok
