WITH t AS (SELECT DISTINCT TenantId AS tenant_id FROM tenant_info WHERE IsActive),
d AS (SELECT DISTINCT tenant_id, CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS day FROM bronze_orders),
f AS (SELECT tenant_id, min(day) AS first FROM d GROUP BY 1),
cal AS (
    SELECT f.tenant_id, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2026-05-28', INTERVAL 1 DAY)) AS DATE) AS day
    FROM f JOIN t USING (tenant_id)
)
SELECT tenant_id, day FROM cal
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.tenant_id = cal.tenant_id AND d.day = cal.day)
UNION ALL
SELECT tenant_id, CAST(NULL AS DATE) FROM t WHERE tenant_id NOT IN (SELECT tenant_id FROM f)
