WITH sl AS (SELECT tenant_id, ingestion_date, count(*) AS rows FROM bronze_orders GROUP BY ALL)
SELECT sl.tenant_id, sl.ingestion_date, sl.rows, r.WarehouseName, r.WarehouseId, r.ConnectionString,
       r.TenantId IS NOT NULL AS known
FROM sl LEFT JOIN tenant_info r ON sl.tenant_id = r.TenantId
