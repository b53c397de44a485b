SELECT CAST(row_number() OVER (ORDER BY TenantId) AS INTEGER) AS rank, TenantId, WarehouseName
FROM tenant_info WHERE coalesce(IsActive, false) AND NOT coalesce(DeletionFlag, false)
