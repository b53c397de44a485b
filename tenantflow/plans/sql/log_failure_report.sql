WITH ok AS (
    SELECT blob_name, written_at, body FROM log_blobs
    WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
),
p AS (
    SELECT json_extract_string(body, '$.event_id') AS event_id,
           json_extract_string(body, '$.run_id') AS run_id,
           json_extract_string(body, '$.tenant_id') AS tenant_id,
           json_extract_string(body, '$.event_type') AS event_type,
           json_extract_string(body, '$.component') AS component,
           json_extract_string(body, '$.details') AS details,
           json_extract_string(body, '$.status') AS status,
           json_extract_string(body, '$.message') AS message,
           CASE WHEN json_type(body, '$.duration_seconds') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER', 'UINTEGER')
                THEN CAST(json_extract(body, '$.duration_seconds') AS DOUBLE) END AS duration_seconds,
           TRY_CAST(json_extract_string(body, '$.event_time') AS TIMESTAMP) AS event_time,
           written_at
    FROM ok
),
ev AS (
    SELECT * EXCLUDE (rn, written_at) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY written_at) AS rn
        FROM p WHERE event_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT tenant_id, component, count(*) AS failures, min(event_time) AS first_failure, max(event_time) AS last_failure,
       first(message ORDER BY event_time DESC, event_id DESC) AS last_message
FROM ev WHERE status = 'FAILED' GROUP BY ALL
