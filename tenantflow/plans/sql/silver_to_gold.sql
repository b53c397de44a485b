WITH tenants AS (
    SELECT m.gold_table, m.source_table, t.TenantId AS tenant_id
    FROM table_mapping m JOIN tenant_info t ON m.tenant_id IS NULL OR m.tenant_id = t.TenantId
    WHERE coalesce(m.is_active, false)
    GROUP BY ALL
),
orders AS (
    SELECT t.gold_table, t.tenant_id, count(DISTINCT o.order_id) AS opened, 0 AS versioned, 0 AS overwritten, false AS refused
    FROM tenants t JOIN bronze_orders o USING (tenant_id)
    WHERE t.source_table = 'orders'
    GROUP BY ALL
),
s AS (
    SELECT * FROM bronze_products JOIN tenants USING (tenant_id)
    WHERE source_table = 'products'
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_id
        ORDER BY ingestion_date DESC, list_price DESC NULLS LAST, cost_price DESC NULLS LAST,
                 category_id DESC NULLS LAST, product_name DESC NULLS LAST, brand DESC NULLS LAST) = 1
),
fit AS (
    SELECT gold_table, tenant_id,
           bool_or(product_id IS NULL OR category_id IS NULL OR cost_price IS NULL OR list_price IS NULL OR product_name IS NULL
                   OR brand IS NULL OR coalesce(length(product_name) > 100 OR length(brand) > 100, false)) AS refused
    FROM s GROUP BY ALL
),
merged AS (
    SELECT s.tenant_id, s.product_id, count(a.product_id) AS active,
           coalesce(bool_or(a.product_id IS NOT NULL AND (a.category_id IS DISTINCT FROM s.category_id
               OR a.cost_price IS DISTINCT FROM s.cost_price OR a.list_price IS DISTINCT FROM s.list_price)), false) AS type2,
           coalesce(bool_or(a.product_id IS NOT NULL AND a.product_name IS DISTINCT FROM s.product_name), false) AS type1
    FROM s LEFT JOIN gold_products a ON a.tenant_id = s.tenant_id AND a.product_id = s.product_id AND a.is_active
    GROUP BY ALL
),
products AS (
    SELECT f.gold_table, f.tenant_id,
           count(*) FILTER (NOT f.refused AND active = 0) AS opened,
           count(*) FILTER (NOT f.refused AND type2) AS versioned,
           count(*) FILTER (NOT f.refused AND active > 0 AND NOT type2 AND type1) AS overwritten,
           f.refused
    FROM fit f JOIN merged m USING (tenant_id)
    GROUP BY ALL
)
SELECT * FROM orders UNION ALL SELECT * FROM products
