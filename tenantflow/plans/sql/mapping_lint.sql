WITH c AS (SELECT * FROM column_mapping WHERE coalesce(is_active, false))
SELECT DISTINCT * FROM (
    SELECT 'no_key' AS "check", target_table AS object FROM c GROUP BY target_table
    HAVING count(*) FILTER (WHERE coalesce(is_primary_key, false)) = 0
    UNION ALL
    SELECT 'duplicate_target', target_table || '.' || target_column FROM c GROUP BY target_table, target_column HAVING count(*) > 1
    UNION ALL
    SELECT 'orphan', table_map_id FROM c
    WHERE table_map_id NOT IN (SELECT table_map_id FROM table_mapping WHERE coalesce(is_active, false))
    UNION ALL
    SELECT 'inactive_table', table_map_id FROM table_mapping WHERE NOT coalesce(is_active, false)
)
