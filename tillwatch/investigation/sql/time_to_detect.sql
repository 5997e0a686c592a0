-- uses: fraud_alerts_load
WITH delays AS (
    SELECT transaction_date,
        (SELECT min(greatest(epoch_us(alert_ts) - epoch_us(transaction_ts), 0)) / 1e6
         FROM fraud_alerts_load a WHERE a.transaction_id = f.transaction_id) AS delay
    FROM fct_transactions f WHERE is_fraudulent
)
SELECT transaction_date, count(*) AS fraud_count, count(delay) AS alerted_count,
    count(*) FILTER (delay < 10) AS within_target, avg(delay) AS mean_seconds,
    median(delay) AS median_seconds, max(delay) AS max_seconds
FROM delays
GROUP BY 1
