-- uses: silver_quality_suite, gold_quality_suite
SELECT layer, DATE '2024-09-30' AS run_date, count(*) AS total_checks,
    count(*) FILTER (passed) AS passed_checks, count(*) FILTER (NOT passed) AS failed_checks,
    count(*) FILTER (NOT passed AND severity = 'critical') AS critical_failures,
    critical_failures > 0 AS halt,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (NOT passed), '') AS failed_names
FROM (SELECT 'silver' AS layer, * FROM silver_quality_suite
      UNION ALL SELECT 'gold', * FROM gold_quality_suite)
GROUP BY layer
