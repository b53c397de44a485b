WITH g AS (SELECT *, row_number() OVER () AS rid FROM gold_products),
k AS (
    SELECT tenant_id, product_id, count(*) AS versions, count(*) FILTER (WHERE coalesce(is_active, false)) AS active_rows
    FROM g GROUP BY ALL
),
o AS (
    SELECT x.tenant_id, x.product_id, count(*) AS "overlaps"
    FROM g x JOIN g y ON x.tenant_id = y.tenant_id AND x.product_id = y.product_id AND x.rid < y.rid
    WHERE x.valid_from < x.valid_to AND y.valid_from < y.valid_to
      AND x.valid_from < y.valid_to AND y.valid_from < x.valid_to
    GROUP BY ALL
)
SELECT k.tenant_id, k.product_id, versions, active_rows, coalesce("overlaps", 0) AS "overlaps"
FROM k LEFT JOIN o USING (tenant_id, product_id)
WHERE active_rows <> 1 OR coalesce("overlaps", 0) > 0
