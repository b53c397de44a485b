WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
)
SELECT * FROM (
    SELECT tenant_id, order_id, count(DISTINCT {'s': status, 'a': amount}) AS versions,
           count(DISTINCT ingestion_date) AS drops, min(ingestion_date) AS first_day, max(ingestion_date) AS last_day
    FROM silver WHERE order_id IS NOT NULL GROUP BY ALL
) WHERE versions > 1
