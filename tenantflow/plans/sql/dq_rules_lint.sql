WITH a AS (SELECT * FROM dq_rules WHERE coalesce(is_active, false))
SELECT DISTINCT * FROM (
    SELECT entity_name, rule_type, column_name, 'unknown_type' AS finding FROM a
    WHERE rule_type IS NULL OR rule_type NOT IN ('NOT_NULL', 'UNIQUE', 'ALLOWED_VALUES')
    UNION ALL
    SELECT entity_name, rule_type, column_name, 'no_list' FROM a WHERE rule_type = 'ALLOWED_VALUES' AND rule_value IS NULL
    UNION ALL
    SELECT entity_name, rule_type, column_name, 'duplicate' FROM a
    GROUP BY entity_name, rule_type, column_name, rule_value, severity, is_active HAVING count(*) > 1
    UNION ALL
    SELECT entity_name, rule_type, column_name, 'no_entity' FROM a
    WHERE entity_name IS NULL OR entity_name NOT IN ('orders', 'products')
)
