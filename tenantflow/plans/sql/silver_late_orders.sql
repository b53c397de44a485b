WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
)
SELECT * FROM (
    SELECT tenant_id, ingestion_date,
           count(*) FILTER (WHERE order_ts < (CAST(ingestion_date - INTERVAL 2 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')) AS late_rows,
           CAST(max(ingestion_date - CAST(order_ts AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS max_lag_days
    FROM silver GROUP BY ALL
) WHERE late_rows > 0
