-- uses: merchant_risk_profiles, current_merchants
SELECT category_name, count(*) AS merchants, sum(total_transactions)::BIGINT AS total_transactions,
    sum(total_volume) AS total_volume, sum(fraud_count)::BIGINT AS fraud_count,
    sum(fraud_volume) AS fraud_volume, sum(fraud_count) / sum(total_transactions) AS fraud_rate,
    count(*) FILTER (computed_risk_tier = 'critical') AS critical_merchants,
    count(*) FILTER (computed_risk_tier IS DISTINCT FROM risk_tier) AS tier_mismatches
FROM merchant_risk_profiles JOIN current_merchants USING (merchant_id)
GROUP BY 1
