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
SELECT * FROM (
    SELECT s.tenant_id, s.product_id, s.category_id, s.cost_price, s.list_price, s.product_name, s.brand,
           CASE WHEN h.product_id IS NULL THEN 'New' WHEN c.product_id IS NOT NULL THEN 'Changed' END AS change_type
    FROM s
    LEFT JOIN has h ON s.tenant_id = h.tenant_id AND s.product_id = h.product_id
    LEFT JOIN chg c ON s.tenant_id = c.tenant_id AND s.product_id = c.product_id
) WHERE change_type IS NOT NULL
