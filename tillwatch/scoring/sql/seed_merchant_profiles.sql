SELECT merchant_id, merchant_name, category_code, category_name, country,
    try_cast(base_fraud_rate::VARCHAR AS DECIMAL(9, 6)) AS historical_fraud_rate, risk_tier
FROM merchant_feed
WHERE merchant_id <> ''
QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY sync_date DESC, feed_seq DESC) = 1
