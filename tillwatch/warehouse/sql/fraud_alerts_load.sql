WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY alert_id ORDER BY ingestion_ts, transaction_id, alert_ts,
            fraud_score, alert_threshold, analyst_action, review_ts, resolution) AS by_landing,
        row_number() OVER (PARTITION BY alert_id ORDER BY review_ts DESC NULLS LAST, transaction_id,
            alert_ts, fraud_score, alert_threshold, analyst_action, resolution) AS by_review
    FROM alert_feed
)
SELECT a.alert_id, a.transaction_id, a.alert_ts, a.fraud_score, a.alert_threshold,
    r.analyst_action, r.review_ts, r.resolution, a.ingestion_ts
FROM ranked a
LEFT JOIN ranked r ON r.alert_id = a.alert_id AND r.by_review = 1 AND r.review_ts IS NOT NULL
WHERE a.by_landing = 1
