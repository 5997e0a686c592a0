-- uses: bronze_to_silver, silver_quality_suite, silver_to_gold, gold_quality_suite
-- uses: warehouse_load, fraud_alerts_load, warehouse_refresh_changed_dates
WITH tasks (step, task, size, fails) AS (
    SELECT 1, 'check_bronze', count(*), count(*) = 0 FROM bronze_transactions
    WHERE timezone('UTC', arrival_ts)::DATE = DATE '2024-09-30'
    UNION ALL SELECT 2, 'bronze_to_silver', count(*), false FROM bronze_to_silver
    UNION ALL SELECT 3, 'silver_quality_suite', count(*), bool_or(severity = 'critical')
        FROM silver_quality_suite WHERE NOT passed
    UNION ALL SELECT 4, 'silver_to_gold', sum(row_count), false FROM silver_to_gold
    UNION ALL SELECT 5, 'gold_quality_suite', count(*), bool_or(severity = 'critical')
        FROM gold_quality_suite WHERE NOT passed
    UNION ALL SELECT 6, 'warehouse_load', count(*), false FROM warehouse_load
    UNION ALL SELECT 7, 'fraud_alerts_load', count(*), false FROM fraud_alerts_load
    UNION ALL SELECT 8, 'warehouse_refresh_views', sum(row_count), false
        FROM warehouse_refresh_changed_dates
)
SELECT step, task,
    CASE WHEN step > stop THEN 'skipped' WHEN step = stop THEN 'failed' ELSE 'success'
    END AS status,
    CASE WHEN status <> 'skipped' THEN size::BIGINT END AS row_count
FROM (SELECT *, min(step) FILTER (fails) OVER () AS stop FROM tasks)
