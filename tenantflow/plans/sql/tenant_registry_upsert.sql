WITH src AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY TenantId ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM tenant_requests
    ) WHERE rn = 1
)
SELECT coalesce(t.TenantId, s.TenantId) AS TenantId,
       CASE WHEN s.TenantId IS NOT NULL THEN s.TenantName ELSE t.TenantName END AS TenantName,
       CASE WHEN s.TenantId IS NOT NULL THEN s.CapacityId ELSE t.CapacityId END AS CapacityId,
       CASE WHEN s.TenantId IS NOT NULL THEN s.ConnectionId ELSE t.ConnectionId END AS ConnectionId,
       t.WorkspaceId,
       CASE WHEN s.TenantId IS NOT NULL THEN 'ws_' || s.TenantId ELSE t.WorkspaceName END AS WorkspaceName,
       t.WarehouseId,
       CASE WHEN s.TenantId IS NOT NULL THEN s.ConnectionString ELSE t.ConnectionString END AS ConnectionString,
       CASE WHEN s.TenantId IS NOT NULL THEN 'dw_' || s.TenantId ELSE t.WarehouseName END AS WarehouseName,
       CASE WHEN s.TenantId IS NOT NULL THEN s.CreatedBy ELSE t.CreatedBy END AS CreatedBy,
       CASE WHEN s.TenantId IS NOT NULL THEN true ELSE t.IsActive END AS IsActive,
       CASE WHEN s.TenantId IS NOT NULL THEN false ELSE t.DeletionFlag END AS DeletionFlag,
       CASE WHEN t.TenantId IS NOT NULL THEN t.DateCreated ELSE DATE '2026-05-29' END AS DateCreated,
       CASE WHEN s.TenantId IS NOT NULL THEN DATE '2026-05-29' ELSE t.LastUpdate END AS LastUpdate
FROM tenant_info t FULL OUTER JOIN src s ON t.TenantId = s.TenantId
