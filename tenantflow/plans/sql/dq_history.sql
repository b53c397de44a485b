WITH r AS (SELECT DISTINCT * FROM dq_results)
SELECT tenantId, entity_name, severity, count(*) AS checks, count(*) FILTER (WHERE status = 'PASSED') AS passed,
       count(*) FILTER (WHERE status = 'PASSED') / count(*) AS pass_rate, sum(failed_count) AS failed_total,
       count(DISTINCT runId) AS runs,
       first(status ORDER BY event_time DESC, (status = 'FAILED') DESC) AS last_status
FROM r GROUP BY ALL
