-- uses: scored_records
SELECT left(sha256('0.7500|' || transaction_id), 32) AS alert_id, transaction_id, merchant_id,
    arrival_ts AS alert_ts, fraud_score, 0.7500 AS alert_threshold,
    NULL::VARCHAR AS analyst_action, NULL::TIMESTAMPTZ AS review_ts, NULL::VARCHAR AS resolution
FROM scored_records
WHERE transaction_id NOT IN ('', 'unknown') AND fraud_score > 0.75
QUALIFY sequence_number = min(sequence_number) OVER (PARTITION BY transaction_id)
