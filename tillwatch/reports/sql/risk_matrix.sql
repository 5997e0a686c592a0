-- uses: mv_fraud_overview
WITH cells AS (
    SELECT risk_tier, channel, sum(high_risk_count) AS risky, sum(total_transactions) AS payments
    FROM mv_fraud_overview GROUP BY 1, 2
)
SELECT risk_tier,
    max(if(channel = 'online', risky / payments, 0)) AS online,
    max(if(channel = 'pos', risky / payments, 0)) AS pos,
    max(if(channel = 'mobile', risky / payments, 0)) AS mobile,
    max(if(channel = 'phone', risky / payments, 0)) AS phone,
    sum(risky) / sum(payments) AS all_channels
FROM cells
GROUP BY 1
