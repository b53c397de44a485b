SELECT tenant_id, product_id, category_id, cost_price, list_price, product_name, brand, ingestion_date, valid_from, valid_to, is_active FROM gold_products
WHERE valid_from <= DATE '2026-04-01' AND DATE '2026-04-01' < valid_to
