WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
),
marks AS (SELECT tenant_id, max(order_ts) AS mark FROM silver WHERE ingestion_date <= DATE '2026-05-21' GROUP BY 1)
SELECT order_id, tenant_id, ingestion_date, order_ts, status, amount
FROM silver LEFT JOIN marks USING (tenant_id)
WHERE ingestion_date > DATE '2026-05-21'
  AND (tenant_id IN (SELECT tenant_id FROM table_mapping WHERE is_active AND source_table = 'orders'
                     AND tenant_id IS NOT NULL AND load_strategy = 'FULL')
       OR mark IS NULL OR order_ts > mark)
