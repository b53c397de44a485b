SELECT product_id, category_id, cost_price, list_price, product_name, brand, 'tenant7' AS tenant_id,
       TIMESTAMP '2026-05-01 06:00:00' AS ingestion_timestamp, DATE '2026-05-01' AS ingestion_date
FROM bronze_products WHERE tenant_id = 'tenant7' AND ingestion_date = '20260501'
