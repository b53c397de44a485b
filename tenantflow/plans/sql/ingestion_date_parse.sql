SELECT DISTINCT ingestion_date, CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) AS day,
       strftime(strptime(ingestion_date, '%Y%m%d'), '%Y-%m-%d') AS day_iso
FROM bronze_orders
