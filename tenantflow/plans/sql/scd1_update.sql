WITH b AS (
    SELECT product_id, category_id, cost_price, list_price, product_name, brand, tenant_id,
           CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date
    FROM bronze_products WHERE product_id IS NOT NULL
),
s AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tenant_id, product_id
            ORDER BY ingestion_date DESC, list_price DESC NULLS LAST, cost_price DESC NULLS LAST,
                     category_id DESC NULLS LAST, product_name DESC NULLS LAST, brand DESC NULLS LAST) AS rn
        FROM b
    ) WHERE rn = 1
)
SELECT g.tenant_id, g.product_id, g.category_id, g.cost_price, g.list_price,
       CASE WHEN coalesce(g.is_active, false) AND s.product_id IS NOT NULL AND g.product_name IS DISTINCT FROM s.product_name
            THEN s.product_name ELSE g.product_name END AS product_name,
       CASE WHEN coalesce(g.is_active, false) AND s.product_id IS NOT NULL AND g.product_name IS DISTINCT FROM s.product_name
            THEN s.brand ELSE g.brand END AS brand,
       g.ingestion_date, g.valid_from, g.valid_to, g.is_active
FROM gold_products g LEFT JOIN s ON g.tenant_id = s.tenant_id AND g.product_id = s.product_id
