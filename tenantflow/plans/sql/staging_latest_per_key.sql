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
SELECT tenant_id, product_id, category_id, cost_price, list_price, product_name, brand, ingestion_date FROM s
