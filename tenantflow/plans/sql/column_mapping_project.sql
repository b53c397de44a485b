WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
)
SELECT order_id, customer_id, status AS order_status, amount AS order_amount, currency AS currency_code, order_ts,
       discount AS discount_rate, tenant_id, ingestion_date
FROM silver
