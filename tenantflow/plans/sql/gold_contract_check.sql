SELECT * FROM (
    SELECT tenant_id, 'product_id null' AS violation, count(*) FILTER (WHERE product_id IS NULL) AS rows FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'category_id null', count(*) FILTER (WHERE category_id IS NULL) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'cost_price null', count(*) FILTER (WHERE cost_price IS NULL) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'list_price null', count(*) FILTER (WHERE list_price IS NULL) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'product_name null', count(*) FILTER (WHERE product_name IS NULL) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'brand null', count(*) FILTER (WHERE brand IS NULL) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'tenant_id null', count(*) FILTER (WHERE tenant_id IS NULL) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'product_name length', count(*) FILTER (WHERE length(product_name) > 100) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'brand length', count(*) FILTER (WHERE length(brand) > 100) FROM bronze_products GROUP BY 1
    UNION ALL SELECT tenant_id, 'tenant_id length', count(*) FILTER (WHERE length(tenant_id) > 50) FROM bronze_products GROUP BY 1
) WHERE rows > 0
