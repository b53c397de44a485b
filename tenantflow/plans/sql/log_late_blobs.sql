WITH b AS (
    SELECT DISTINCT blob_name, CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS landed,
           TRY_CAST(split_part(blob_name, '/', 1) || '-' || split_part(blob_name, '/', 2) || '-' || split_part(blob_name, '/', 3) AS DATE) AS ev
    FROM log_blobs
)
SELECT landed, count(*) AS blobs, count(*) FILTER (WHERE ev < landed) AS late FROM b GROUP BY 1
