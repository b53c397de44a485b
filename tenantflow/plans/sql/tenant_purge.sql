WITH silver_orders AS (SELECT DISTINCT * FROM bronze_orders),
silver_products AS (SELECT DISTINCT * FROM bronze_products),
held AS (
    SELECT 'bronze_orders' AS table_name, tenant_id FROM bronze_orders
    UNION ALL SELECT 'bronze_products', tenant_id FROM bronze_products
    UNION ALL SELECT 'silver_orders', tenant_id FROM silver_orders
    UNION ALL SELECT 'silver_products', tenant_id FROM silver_products
    UNION ALL SELECT 'gold_products', tenant_id FROM gold_products
),
gone AS (SELECT TenantId AS tenant_id FROM tenant_info WHERE DeletionFlag),
counts AS (
    SELECT table_name, count(*) FILTER (tenant_id NOT IN (SELECT tenant_id FROM gone)) AS rows_left FROM held GROUP BY table_name
)
SELECT g.tenant_id, c.table_name,
       (SELECT count(*) FROM held h WHERE h.tenant_id = g.tenant_id AND h.table_name = c.table_name) AS rows_removed, c.rows_left
FROM gone g CROSS JOIN counts c
