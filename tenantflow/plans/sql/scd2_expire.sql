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
),
a AS (SELECT * FROM gold_products WHERE coalesce(is_active, false)),
has AS (SELECT DISTINCT tenant_id, product_id FROM a),
chg AS (
    SELECT DISTINCT a.tenant_id, a.product_id FROM a JOIN s USING (tenant_id, product_id)
    WHERE a.category_id IS DISTINCT FROM s.category_id OR a.cost_price IS DISTINCT FROM s.cost_price
       OR a.list_price IS DISTINCT FROM s.list_price
)
SELECT g.tenant_id, g.product_id, g.category_id, g.cost_price, g.list_price, g.product_name, g.brand, g.ingestion_date,
       g.valid_from,
       CASE WHEN coalesce(g.is_active, false) AND c.product_id IS NOT NULL THEN DATE '2026-05-29' ELSE g.valid_to END AS valid_to,
       CASE WHEN coalesce(g.is_active, false) AND c.product_id IS NOT NULL THEN false ELSE g.is_active END AS is_active
FROM gold_products g LEFT JOIN chg c ON g.tenant_id = c.tenant_id AND g.product_id = c.product_id
