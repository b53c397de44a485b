WITH t AS (SELECT DISTINCT TenantId FROM tenant_info WHERE coalesce(IsActive, false) AND NOT coalesce(DeletionFlag, false)),
m AS (SELECT * FROM table_mapping WHERE coalesce(is_active, false)),
spec AS (SELECT t.TenantId, m.* EXCLUDE (tenant_id) FROM m JOIN t ON m.tenant_id = t.TenantId),
gen AS (
    SELECT t.TenantId, m.* EXCLUDE (tenant_id) FROM m CROSS JOIN t WHERE m.tenant_id IS NULL
      AND NOT EXISTS (SELECT 1 FROM spec WHERE spec.TenantId = t.TenantId AND spec.source_table = m.source_table)
)
SELECT TenantId, table_map_id, source_table, silver_table, gold_table, load_strategy, watermark_column FROM spec
UNION ALL
SELECT TenantId, table_map_id, source_table, silver_table, gold_table, load_strategy, watermark_column FROM gen
