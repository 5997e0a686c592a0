-- uses: seed_merchant_profiles
SELECT transaction_id, p.merchant_id IS NOT NULL AS profile_found,
    CASE risk_tier WHEN 'low' THEN 0.05 WHEN 'high' THEN 0.25 WHEN 'critical' THEN 0.35
         ELSE 0.15 END AS tier_weight,
    CASE channel WHEN 'pos' THEN 0.05 WHEN 'mobile' THEN 0.08 WHEN 'online' THEN 0.18
         WHEN 'phone' THEN 0.25 ELSE 0.10 END AS channel_weight,
    CASE WHEN amount_usd > 2000 THEN 0.20 WHEN amount_usd > 500 THEN 0.12
         WHEN amount_usd > 200 THEN 0.05 ELSE 0.00 END AS amount_weight,
    least(3 * coalesce(historical_fraud_rate, 0.03), 0.20)::DECIMAL(10, 6) AS history_weight,
    round(least(greatest(tier_weight + channel_weight + amount_weight + history_weight, 0), 1),
          4)::DECIMAL(5, 4) AS rule_score,
    CASE WHEN rule_score >= 0.75 THEN 'declined' WHEN rule_score >= 0.45 THEN 'held'
         ELSE 'approved' END AS decision
FROM fct_transactions f LEFT JOIN seed_merchant_profiles p ON p.merchant_id = f.merchant_id
