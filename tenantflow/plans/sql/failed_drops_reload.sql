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
),
loads AS (
    SELECT *, regexp_extract(details, '(?s)source: (.*?), target: ', 1) AS source_table, CAST(event_time AS DATE) AS ingestion_date,
           row_number() OVER (PARTITION BY source_table, tenant_id, CAST(event_time AS DATE) ORDER BY event_time DESC, event_id DESC) AS place
    FROM ev
    WHERE event_type = 'BRONZE_TO_SILVER' AND status IN ('SUCCESS', 'FAILED') AND event_time IS NOT NULL
      AND regexp_matches(details, '(?s)source: (.*?), target: ')
),
drops AS (
    SELECT 'orders' AS source_table, tenant_id, ingestion_date, count(*) AS rows_loaded FROM (SELECT DISTINCT * FROM bronze_orders) GROUP BY ALL
    UNION ALL
    SELECT 'products', tenant_id, ingestion_date, count(*) FROM (SELECT DISTINCT * FROM bronze_products) GROUP BY ALL
),
dated AS (SELECT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date) FROM drops)
SELECT d.source_table, d.tenant_id, d.ingestion_date, l.event_time AS failed_at, l.message, d.rows_loaded
FROM dated d LEFT JOIN (SELECT * FROM loads WHERE place = 1) l USING (source_table, tenant_id, ingestion_date)
WHERE l.status IS DISTINCT FROM 'SUCCESS'
