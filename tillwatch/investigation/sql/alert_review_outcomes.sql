-- uses: fraud_alerts_load
WITH dated AS (
    SELECT *, timezone('UTC', alert_ts)::DATE AS alert_date,
        timezone('UTC', review_ts)::DATE AS review_date
    FROM fraud_alerts_load
), days AS (
    SELECT alert_date, count(*) AS alerts, count(review_ts) AS reviewed,
        count(*) FILTER (resolution = 'confirmed_fraud') AS confirmed,
        count(*) FILTER (resolution = 'false_positive') AS false_positives,
        confirmed / nullif(confirmed + false_positives, 0) AS confirmed_share,
        avg(greatest(epoch_us(review_ts) - epoch_us(alert_ts), 0) / 60e6)
            FILTER (review_ts IS NOT NULL) AS avg_review_minutes
    FROM dated GROUP BY 1
)
SELECT *, (SELECT count(*) FROM dated
           WHERE dated.alert_date <= days.alert_date
               AND (review_date IS NULL OR review_date > days.alert_date)) AS open_backlog
FROM days
