WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
)
SELECT order_id, customer_id, status, amount, currency, order_ts, order_priority, sales_channel, discount, notes,
       tenant_id, ingestion_date
FROM silver WHERE tenant_id = '007'
