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
results AS (SELECT DISTINCT * FROM dq_results),
tenants AS (
    SELECT TenantId AS tenant_id FROM tenant_info UNION SELECT tenant_id FROM bronze_orders
    UNION SELECT tenant_id FROM bronze_products UNION SELECT tenant_id FROM gold_products
)
SELECT tenant_id, EXISTS (FROM tenant_info WHERE TenantId = t.tenant_id) AS registered,
       EXISTS (FROM tenant_info WHERE TenantId = t.tenant_id AND IsActive) AS active,
       (SELECT max(CAST(strptime(d.ingestion_date, '%Y%m%d') AS DATE))
        FROM (SELECT tenant_id, ingestion_date FROM bronze_orders UNION SELECT tenant_id, ingestion_date FROM bronze_products) d
        WHERE d.tenant_id = t.tenant_id) AS last_drop,
       (SELECT count(DISTINCT order_id) FROM bronze_orders o WHERE o.tenant_id = t.tenant_id) AS orders,
       (SELECT count(DISTINCT product_id) FROM gold_products g WHERE g.tenant_id = t.tenant_id AND is_active) AS live_products,
       (SELECT count(*) FROM ev WHERE ev.tenant_id = t.tenant_id AND event_type = 'BRONZE_TO_SILVER') AS loads,
       (SELECT count(*) FROM ev WHERE ev.tenant_id = t.tenant_id AND event_type = 'BRONZE_TO_SILVER' AND status = 'FAILED') AS failed_loads,
       (SELECT max(event_time) FROM ev WHERE ev.tenant_id = t.tenant_id AND event_type = 'BRONZE_TO_SILVER' AND status = 'SUCCESS') AS last_success_at,
       (SELECT sum(failed_count) FROM results r JOIN (
            SELECT tenantId, first(runId ORDER BY event_time DESC, runId DESC) AS runId FROM results GROUP BY 1) USING (tenantId, runId)
        WHERE r.tenantId = t.tenant_id) AS dq_failed
FROM tenants t WHERE tenant_id IS NOT NULL
