-- Each usable record with its rule score and decision.
-- uses: stream_decode_records, seed_merchant_profiles
SELECT r.*,
    round(least(greatest(
        CASE risk_tier WHEN 'low' THEN 0.05 WHEN 'high' THEN 0.25 WHEN 'critical' THEN 0.35
             ELSE 0.15 END
        + CASE channel WHEN 'pos' THEN 0.05 WHEN 'mobile' THEN 0.08 WHEN 'online' THEN 0.18
               WHEN 'phone' THEN 0.25 ELSE 0.10 END
        + CASE WHEN amount_usd > 2000 THEN 0.20 WHEN amount_usd > 500 THEN 0.12
               WHEN amount_usd > 200 THEN 0.05 ELSE 0.00 END
        + least(3 * coalesce(historical_fraud_rate, 0.03), 0.20), 0), 1),
        4)::DECIMAL(5, 4) AS fraud_score,
    CASE WHEN fraud_score >= 0.75 THEN 'declined' WHEN fraud_score >= 0.45 THEN 'held'
         ELSE 'approved' END AS decision
FROM stream_decode_records r LEFT JOIN seed_merchant_profiles USING (merchant_id)
WHERE status = 'ok'
