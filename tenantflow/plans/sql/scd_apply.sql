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
bad AS (
    SELECT DISTINCT tenant_id FROM s
    WHERE product_id IS NULL OR category_id IS NULL OR cost_price IS NULL OR list_price IS NULL
       OR product_name IS NULL OR brand IS NULL OR tenant_id IS NULL
       OR length(product_name) > 100 OR length(brand) > 100 OR length(tenant_id) > 50
),
s_ok AS (SELECT * FROM s WHERE tenant_id NOT IN (SELECT tenant_id FROM bad) AND product_id IS NOT NULL),
a AS (SELECT * FROM gold_products WHERE coalesce(is_active, false)),
has AS (SELECT DISTINCT tenant_id, product_id FROM a),
chg AS (
    SELECT DISTINCT a.tenant_id, a.product_id FROM a JOIN s_ok s USING (tenant_id, product_id)
    WHERE a.category_id IS DISTINCT FROM s.category_id OR a.cost_price IS DISTINCT FROM s.cost_price
       OR a.list_price IS DISTINCT FROM s.list_price
)
SELECT tenant_id, product_id, category_id, cost_price, list_price, product_name, brand, ingestion_date, valid_from, valid_to, is_active FROM gold_products WHERE NOT coalesce(is_active, false)
UNION ALL
SELECT a.tenant_id, a.product_id, a.category_id, a.cost_price, a.list_price,
       CASE WHEN c.product_id IS NULL AND s.product_id IS NOT NULL AND a.product_name IS DISTINCT FROM s.product_name
            THEN s.product_name ELSE a.product_name END,
       CASE WHEN c.product_id IS NULL AND s.product_id IS NOT NULL AND a.product_name IS DISTINCT FROM s.product_name
            THEN s.brand ELSE a.brand END,
       a.ingestion_date, a.valid_from,
       CASE WHEN c.product_id IS NOT NULL THEN DATE '2026-05-29' ELSE a.valid_to END,
       CASE WHEN c.product_id IS NOT NULL THEN false ELSE a.is_active END
FROM a
LEFT JOIN chg c ON a.tenant_id = c.tenant_id AND a.product_id = c.product_id
LEFT JOIN s_ok s ON a.tenant_id = s.tenant_id AND a.product_id = s.product_id
UNION ALL
SELECT s.tenant_id, s.product_id, s.category_id, s.cost_price, s.list_price, s.product_name, s.brand, s.ingestion_date,
       DATE '2026-05-29', DATE '9999-12-31', true
FROM s_ok s
WHERE (s.tenant_id, s.product_id) IN (SELECT (tenant_id, product_id) FROM chg)
   OR (s.tenant_id, s.product_id) NOT IN (SELECT (tenant_id, product_id) FROM has)
