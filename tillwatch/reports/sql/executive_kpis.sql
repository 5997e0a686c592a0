-- uses: mv_daily_kpis
WITH measures AS (
    SELECT coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions,
        coalesce(sum(total_volume), 0)::DECIMAL(22, 2) AS total_volume,
        coalesce(sum(fraud_count), 0)::BIGINT AS fraud_count,
        coalesce(sum(fraud_count) / sum(total_transactions), 0) AS platform_fraud_rate,
        coalesce(sum(detection_rate * fraud_count) / sum(fraud_count), 0) AS detection_rate,
        coalesce(sum(avg_latency_ms * total_transactions) / sum(total_transactions), 0)
            AS avg_latency_ms
    FROM mv_daily_kpis
)
SELECT *, detection_rate - 0.85 AS detection_vs_target,
    0.008 - platform_fraud_rate AS fraud_rate_vs_target, 3000 - avg_latency_ms AS latency_vs_target
FROM measures
