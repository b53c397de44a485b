WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
)
SELECT tenant_id, count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('O', 'F', 'P')) AS failed_count
FROM silver GROUP BY 1
