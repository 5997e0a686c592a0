WITH rates AS (
    SELECT channel, (step / 100)::DECIMAL(3, 2) AS threshold, count(*) AS total_transactions,
        count(*) FILTER (is_fraudulent) AS fraud_count,
        coalesce(count(*) FILTER (flagged AND is_fraudulent) / nullif(fraud_count, 0), 0)
            AS detection_rate,
        count(*) FILTER (flagged AND NOT is_fraudulent) / count(*) FILTER (flagged)
            AS false_positive_rate,
        count(*) FILTER (flagged IS NOT TRUE) / count(*) AS approval_rate
    FROM (SELECT *, 100 * fraud_score > step AS flagged
          FROM (SELECT *, unnest(range(101)) AS step FROM fct_transactions))
    GROUP BY channel, step
), best AS (
    SELECT * FROM rates WHERE detection_rate >= 0.85
    QUALIFY threshold = max(threshold) OVER (PARTITION BY channel)
)
SELECT today.channel, today.total_transactions, today.fraud_count,
    today.detection_rate AS current_detection_rate, today.approval_rate AS current_approval_rate,
    best.threshold, best.detection_rate, best.false_positive_rate, best.approval_rate
FROM rates today LEFT JOIN best ON best.channel IS NOT DISTINCT FROM today.channel
WHERE today.threshold = 0.45
