-- uses: mv_fraud_overview, mv_chargeback_trends, mv_daily_kpis
WITH described (view_name, row_count, first_date, last_date, total_count, total_amount) AS (
    SELECT 'mv_fraud_overview', count(*), min(transaction_date), max(transaction_date),
        sum(total_transactions), sum(total_volume) FROM mv_fraud_overview
    UNION ALL
    SELECT 'mv_chargeback_trends', count(*), min(transaction_date), max(transaction_date),
        sum(chargeback_count), sum(chargeback_amount) FROM mv_chargeback_trends
    UNION ALL
    SELECT 'mv_daily_kpis', count(*), min(transaction_date), max(transaction_date),
        sum(total_transactions), sum(total_volume) FROM mv_daily_kpis
)
SELECT * REPLACE (coalesce(total_count, 0)::BIGINT AS total_count,
                  coalesce(total_amount, 0)::DECIMAL(22, 2) AS total_amount)
FROM described
