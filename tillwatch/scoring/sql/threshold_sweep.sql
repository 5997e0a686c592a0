WITH counts AS (
    SELECT (step / 100)::DECIMAL(3, 2) AS threshold,
        count(*) FILTER (100 * fraud_score > step) AS total_flagged,
        count(*) FILTER (100 * fraud_score > step AND is_fraudulent) AS detected,
        count(*) FILTER (100 * fraud_score > step AND NOT is_fraudulent) AS false_positives,
        count(transaction_id) AS payments, count(*) FILTER (is_fraudulent) AS frauds,
        sum(amount_usd) FILTER (is_fraudulent AND (100 * fraud_score > step) IS NOT TRUE) AS missed
    FROM range(101) steps (step)
    LEFT JOIN (SELECT *, unnest(range(101)) AS step FROM fct_transactions) USING (step)
    GROUP BY step
)
SELECT threshold, total_flagged, detected, false_positives,
    coalesce(detected / nullif(frauds, 0), 0) AS detection_rate,
    coalesce(false_positives / nullif(total_flagged, 0), 0) AS false_positive_rate,
    coalesce((payments - total_flagged) / nullif(payments, 0), 0) AS approval_rate,
    coalesce(missed, 0)::DECIMAL(22, 2) AS missed_fraud_volume,
    detection_rate >= 0.85 AS meets_detection_target,
    false_positive_rate < 0.05 AS meets_false_positive_target
FROM counts
