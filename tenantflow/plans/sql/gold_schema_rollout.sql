WITH t AS (SELECT DISTINCT TenantId AS tenant_id FROM tenant_info WHERE IsActive)
SELECT tenant_id, count(*) AS rows,
       count(*) FILTER (WHERE length(product_name) <= 60 AND length(brand) <= 60 AND category_id BETWEEN -32768 AND 32767) AS rows_fit,
       count(*) = count(*) FILTER (WHERE length(product_name) <= 60 AND length(brand) <= 60 AND category_id BETWEEN -32768 AND 32767) AS fits
FROM gold_products WHERE tenant_id IN (SELECT tenant_id FROM t) GROUP BY 1
