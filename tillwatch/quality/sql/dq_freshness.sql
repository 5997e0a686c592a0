WITH spans (table_name, row_count, first_date, last_date) AS (
    SELECT 'bronze_transactions', count(*), timezone('UTC', min(arrival_ts))::DATE,
        timezone('UTC', max(arrival_ts))::DATE FROM bronze_transactions
    UNION ALL
    SELECT 'fct_transactions', count(*), min(transaction_date), max(transaction_date)
    FROM fct_transactions
    UNION ALL
    SELECT 'chargeback_feed', count(*), min(chargeback_date), max(chargeback_date)
    FROM chargeback_feed
    UNION ALL
    SELECT 'alert_feed', count(*), timezone('UTC', min(alert_ts))::DATE,
        timezone('UTC', max(alert_ts))::DATE FROM alert_feed
    UNION ALL
    SELECT 'merchant_feed', count(*), min(sync_date), max(sync_date) FROM merchant_feed
)
SELECT *, (last_date - first_date)::INT AS span_days,
    (DATE '2024-10-01' - last_date)::INT AS age_days, row_count > 0 AND age_days <= 2 AS passed,
    if(row_count > 0, 'warning', 'critical') AS severity
FROM spans
