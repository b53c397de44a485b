WITH r AS (SELECT DISTINCT * FROM dq_results),
latest AS (SELECT tenantId, first(runId ORDER BY event_time DESC, runId DESC) AS runId FROM r GROUP BY 1),
sums AS (
    SELECT r.tenantId AS tenant_id,
           coalesce(sum(failed_count) FILTER (WHERE severity = 'HIGH'), 0) AS high_failed,
           coalesce(sum(failed_count) FILTER (WHERE severity = 'MEDIUM'), 0) AS medium_failed
    FROM r JOIN latest USING (tenantId, runId) GROUP BY 1
),
t AS (SELECT DISTINCT TenantId AS tenant_id FROM tenant_info WHERE IsActive)
SELECT t.tenant_id, coalesce(high_failed, 0) AS high_failed, coalesce(medium_failed, 0) AS medium_failed,
       coalesce(high_failed, 0) > 0 OR coalesce(medium_failed, 0) > 10 AS held
FROM t LEFT JOIN sums USING (tenant_id)
