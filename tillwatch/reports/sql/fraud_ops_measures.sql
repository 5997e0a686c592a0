-- uses: mv_fraud_overview
WITH measures AS (
    SELECT if(grouping(channel) = 1, 'all', 'channel') AS grain, channel,
        coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions,
        coalesce(sum(total_volume), 0)::DECIMAL(22, 2) AS total_volume,
        coalesce(sum(high_risk_count), 0)::BIGINT AS high_risk_count,
        coalesce(sum(high_risk_count) / sum(total_transactions), 0) AS high_risk_rate,
        coalesce(sum(avg_fraud_score * total_transactions) / sum(total_transactions), 0)
            AS avg_fraud_score,
        coalesce(sum(100 * chargeback_volume) / nullif(sum(100 * total_volume), 0), 0)
            AS chargeback_rate
    FROM mv_fraud_overview
    GROUP BY ROLLUP (channel)
)
SELECT *, CASE WHEN chargeback_rate >= 0.05 THEN '#E24B4A'
               WHEN chargeback_rate >= 0.02 THEN '#EF9F27' ELSE '#639922' END AS fraud_rate_color
FROM measures
