SELECT DISTINCT product_id, category_id, cost_price, list_price, product_name, brand, tenant_id, ingestion_date FROM bronze_products
