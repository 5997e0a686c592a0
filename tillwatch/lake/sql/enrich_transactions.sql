-- uses: bronze_to_silver, seed_merchant_profiles, chargebacks_load
WITH disputes AS (
    SELECT transaction_id, count(*) AS cases, sum(c.amount_usd) AS amount,
        min(chargeback_date) AS first_chargeback_date
    FROM bronze_to_silver JOIN chargebacks_load c USING (transaction_id)
    WHERE chargeback_date - transaction_date BETWEEN 0 AND 45
    GROUP BY 1
)
SELECT transaction_id, transaction_ts, transaction_date, merchant_id, card_token, amount_usd,
    category_name, risk_tier, historical_fraud_rate, coalesce(cases, 0) AS chargeback_count,
    coalesce(amount, 0)::DECIMAL(22, 2) AS chargeback_amount, first_chargeback_date,
    count(*) OVER (card RANGE 3600000000 PRECEDING) AS txn_count_1h,
    count(*) OVER (card RANGE 24 * 3600000000 PRECEDING) AS txn_count_24h,
    count(*) OVER (card RANGE 168 * 3600000000 PRECEDING) AS txn_count_7d
FROM bronze_to_silver
LEFT JOIN seed_merchant_profiles USING (merchant_id)
LEFT JOIN disputes USING (transaction_id)
WINDOW card AS (PARTITION BY card_token ORDER BY epoch_us(transaction_ts))
