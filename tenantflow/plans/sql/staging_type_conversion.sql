SELECT product_id, category_id, cost_price, list_price, substr(product_name, 1, 100) AS product_name,
       substr(brand, 1, 100) AS brand, substr(tenant_id, 1, 50) AS tenant_id,
       CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date
FROM bronze_products
