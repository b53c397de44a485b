WITH silver AS (
    SELECT DISTINCT * REPLACE (CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS ingestion_date)
    FROM bronze_orders
),
st AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, order_id
                                     ORDER BY ingestion_date DESC, amount DESC NULLS LAST) AS rn
        FROM silver WHERE order_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT tenant_id, order_id, upper(trim(status)) AS order_status, amount AS order_amount,
       DATE '2026-05-29' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_active
FROM st
