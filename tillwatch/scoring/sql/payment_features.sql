-- uses: seed_merchant_profiles, card_bins_reload, score_transactions
WITH features AS (
    SELECT transaction_id, transaction_date, is_fraudulent,
        ln((greatest(amount_usd::DOUBLE, 0) + 1) / 40) AS log_amount,
        abs(log_amount) AS log_amount_spread,
        ln(greatest(coalesce(historical_fraud_rate, 0.03), 0.001)) AS log_merchant_rate,
        historical_fraud_rate IS NULL AS merchant_rate_missing,
        lower(trim(channel, ' ')) = 'online' AS channel_online,
        lower(trim(channel, ' ')) = 'pos' AS channel_pos,
        lower(trim(channel, ' ')) = 'mobile' AS channel_mobile,
        lower(trim(channel, ' ')) = 'phone' AS channel_phone,
        lower(risk_tier) = 'low' AS tier_low,
        lower(risk_tier) = 'medium' AS tier_medium,
        lower(risk_tier) = 'high' AS tier_high,
        lower(risk_tier) = 'critical' AS tier_critical,
        hour(timezone('UTC', transaction_ts)) AS hour, hour < 6 AS at_night,
        tier_weight, rule_score, issuing_country <> country_code AS foreign_card,
        count(*) OVER (card RANGE 3600000000 PRECEDING) AS txn_count_1h,
        count(*) OVER (card RANGE 24 * 3600000000 PRECEDING) AS txn_count_24h,
        count(*) OVER (card RANGE 168 * 3600000000 PRECEDING) AS txn_count_7d
    FROM fct_transactions
    JOIN score_transactions USING (transaction_id)
    LEFT JOIN seed_merchant_profiles USING (merchant_id)
    LEFT JOIN card_bins_reload ON bin_prefix = regexp_extract(card_token, '^tok_([0-9]{6})_', 1)
    WINDOW card AS (PARTITION BY card_token ORDER BY epoch_us(transaction_ts))
)
SELECT transaction_id, transaction_date, is_fraudulent,
    coalesce(COLUMNS(* EXCLUDE (transaction_id, transaction_date, is_fraudulent))::DOUBLE, 0)
FROM features
