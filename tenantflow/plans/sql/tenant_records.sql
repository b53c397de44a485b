SELECT TenantId, TenantName, 'ws_' || TenantId AS WorkspaceName, 'dw_' || TenantId AS WarehouseName,
       true AS IsActive, false AS DeletionFlag, DATE '2026-05-29' AS DateCreated, DATE '2026-05-29' AS LastUpdate, request_id
FROM tenant_requests
