-- uses: scored_records
WITH latest AS (
    SELECT transaction_id, fraud_score, decision, merchant_id, amount_usd, channel,
        arrival_ts AS scored_at, floor(epoch(arrival_ts))::BIGINT + 90 * 86400 AS expires_at
    FROM scored_records
    WHERE transaction_id <> ''
    QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY transaction_id)
)
SELECT * FROM latest
UNION ALL
SELECT * FROM fraud_decisions WHERE transaction_id NOT IN (SELECT transaction_id FROM latest)
