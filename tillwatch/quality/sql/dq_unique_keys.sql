WITH tables (table_name, key_column) AS (
    VALUES ('bronze_transactions', 'transaction_id'), ('fct_transactions', 'transaction_id'),
        ('chargeback_feed', 'chargeback_id'), ('alert_feed', 'alert_id'),
        ('dim_merchants', 'merchant_id')
), keys (table_name, copies, variants) AS (
    SELECT 'bronze_transactions', count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (arrival_ts) FROM bronze_transactions) content GROUP BY transaction_id
    UNION ALL
    SELECT 'fct_transactions', count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (ingestion_ts) FROM fct_transactions) content GROUP BY transaction_id
    UNION ALL
    SELECT 'chargeback_feed', count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (ingestion_ts) FROM chargeback_feed) content GROUP BY chargeback_id
    UNION ALL
    SELECT 'alert_feed', count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (ingestion_ts) FROM alert_feed) content GROUP BY alert_id
    UNION ALL
    SELECT 'dim_merchants', count(*), count(DISTINCT content)
    FROM (SELECT * EXCLUDE (merchant_sk) FROM dim_merchants WHERE is_current) content
    GROUP BY merchant_id
)
SELECT table_name, key_column, coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS distinct_keys, row_count - distinct_keys AS duplicates,
    count(*) FILTER (variants > 1) AS conflicting_keys, duplicates = 0 AS passed,
    'critical' AS severity
FROM tables LEFT JOIN keys USING (table_name)
GROUP BY 1, 2
