SELECT entity_name,
       count(*) FILTER (WHERE coalesce(is_active, false)) AS active_rules,
       coalesce(string_agg(coalesce(rule_type, '') || ':' || coalesce(column_name, ''), ','
                ORDER BY coalesce(rule_type, '') || ':' || coalesce(column_name, ''))
                FILTER (WHERE coalesce(is_active, false)), '') AS rule_list
FROM dq_rules GROUP BY 1
