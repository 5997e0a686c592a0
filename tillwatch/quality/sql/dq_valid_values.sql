WITH codes AS (
    SELECT arrival_ts, unnest(['channel', 'fraud_decision', 'transaction_type']) AS column_name,
        unnest([channel, fraud_decision, transaction_type]) AS invalid_value,
        unnest([channel IN ('online', 'pos', 'mobile', 'phone'),
                fraud_decision IN ('approved', 'held', 'declined'),
                transaction_type IN ('purchase', 'auth_only', 'refund')]) AS allowed
    FROM bronze_transactions
)
SELECT column_name, invalid_value, count(*) AS row_count, min(arrival_ts) AS first_arrival,
    max(arrival_ts) AS last_arrival
FROM codes
WHERE NOT allowed
GROUP BY 1, 2
