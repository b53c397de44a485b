WITH dated AS (SELECT * REPLACE (coalesce(valid_from, ingestion_date) AS valid_from) FROM gold_products),
versions AS (
    SELECT tenant_id, product_id, category_id, cost_price, list_price, product_name, brand, ingestion_date, valid_from, max(valid_to) AS valid_to
    FROM dated GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY tenant_id, product_id
        ORDER BY valid_from NULLS FIRST, valid_to NULLS FIRST, ingestion_date NULLS FIRST, list_price NULLS FIRST, cost_price NULLS FIRST,
                 category_id NULLS FIRST, product_name NULLS FIRST, brand NULLS FIRST) AS place
    FROM versions
)
SELECT v.tenant_id, v.product_id, v.category_id, v.cost_price, v.list_price, v.product_name, v.brand, v.ingestion_date, v.valid_from,
       CASE WHEN n.place IS NULL THEN DATE '9999-12-31' ELSE n.valid_from END AS valid_to, n.place IS NULL AS is_active
FROM placed v LEFT JOIN placed n
  ON v.tenant_id IS NOT DISTINCT FROM n.tenant_id AND v.product_id IS NOT DISTINCT FROM n.product_id AND n.place = v.place + 1
