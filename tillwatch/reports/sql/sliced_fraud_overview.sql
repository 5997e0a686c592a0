-- uses: mv_fraud_overview
SELECT category_name, risk_tier, channel, sum(total_transactions)::BIGINT AS total_transactions,
    sum(total_volume)::DECIMAL(22, 2) AS total_volume,
    sum(high_risk_count)::BIGINT AS high_risk_count,
    sum(high_risk_count) / sum(total_transactions) AS high_risk_rate,
    coalesce(sum(chargeback_volume) / nullif(sum(total_volume), 0), 0) AS chargeback_rate
FROM mv_fraud_overview
WHERE transaction_date BETWEEN DATE '2024-06-01' AND DATE '2024-07-31'
    AND channel IN ('online', 'phone')
    AND risk_tier IN (SELECT risk_tier FROM dim_merchants WHERE risk_tier IN ('high', 'critical'))
GROUP BY 1, 2, 3
