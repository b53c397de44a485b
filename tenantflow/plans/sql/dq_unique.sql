WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
),
v AS (SELECT tenant_id, order_id, count(*) AS n FROM silver GROUP BY ALL)
SELECT tenant_id, count(*) FILTER (WHERE n > 1) AS failed_count FROM v GROUP BY 1
