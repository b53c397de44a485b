WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
),
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY tenant_id, order_id
            ORDER BY ingestion_date DESC, amount DESC NULLS LAST, status DESC NULLS LAST,
                     customer_id DESC NULLS LAST, currency DESC NULLS LAST, order_ts DESC NULLS LAST,
                     order_priority DESC NULLS LAST, sales_channel DESC NULLS LAST, discount DESC NULLS LAST,
                     notes DESC NULLS LAST) AS rn
        FROM silver WHERE order_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT tenant_id, order_id, ingestion_date, status, amount, customer_id FROM cur
