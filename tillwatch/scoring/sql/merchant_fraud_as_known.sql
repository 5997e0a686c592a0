WITH evidence AS (
    SELECT transaction_id, ingestion_ts FROM chargeback_feed
    UNION ALL
    SELECT transaction_id, ingestion_ts FROM alert_feed WHERE resolution = 'confirmed_fraud'
), paid AS (
    SELECT transaction_id, merchant_id, transaction_ts, min(e.ingestion_ts) AS fraud_known_ts
    FROM fct_transactions LEFT JOIN evidence e USING (transaction_id)
    GROUP BY ALL
)
SELECT p.transaction_id, p.merchant_id, p.transaction_ts, p.fraud_known_ts,
    count(earlier.transaction_id) AS prior_transactions,
    count(*) FILTER (earlier.fraud_known_ts < p.transaction_ts) AS known_frauds,
    coalesce(known_frauds / nullif(prior_transactions, 0), 0.03) AS known_fraud_rate
FROM paid p
LEFT JOIN paid earlier ON earlier.merchant_id = p.merchant_id
    AND earlier.transaction_ts < p.transaction_ts
    AND earlier.transaction_ts >= p.transaction_ts - to_hours(720)
GROUP BY 1, 2, 3, 4
