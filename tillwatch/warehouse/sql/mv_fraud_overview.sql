SELECT transaction_date, category_name, risk_tier, channel, count(*) AS total_transactions,
    sum(amount_usd)::DECIMAL(22, 2) AS total_volume,
    count(*) FILTER (fraud_score > 0.7) AS high_risk_count, avg(fraud_score) AS avg_fraud_score,
    coalesce(sum(amount_usd) FILTER (chargeback_flag), 0)::DECIMAL(22, 2) AS chargeback_volume,
    count(*) FILTER (chargeback_flag) / count(*) AS chargeback_rate
FROM fct_transactions JOIN dim_merchants USING (merchant_id)
WHERE is_current AND transaction_date >= DATE '2024-08-01' - 90
GROUP BY ALL
