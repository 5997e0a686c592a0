-- The card counts alone; the model's predictions are tested by their accuracy.
-- uses: stream_dedup, bronze_to_silver
WITH history AS (
    SELECT transaction_id, card_token, transaction_ts, NULL AS sequence_number FROM bronze_to_silver
    UNION ALL
    SELECT transaction_id, card_token, transaction_ts, sequence_number
    FROM stream_dedup ANTI JOIN bronze_to_silver USING (transaction_id)
), payments AS (
    SELECT *, if(card_token IS NULL OR transaction_ts IS NULL, NULL, 1) AS itself FROM stream_dedup
)
SELECT p.transaction_id, p.sequence_number,
    itself + count(*) FILTER (h.transaction_ts >= p.transaction_ts - to_hours(1)) AS txn_count_1h,
    itself + count(*) FILTER (h.transaction_ts >= p.transaction_ts - to_hours(24)) AS txn_count_24h,
    itself + count(*) FILTER (h.transaction_ts >= p.transaction_ts - to_hours(168)) AS txn_count_7d
FROM payments p
LEFT JOIN history h ON h.card_token = p.card_token AND h.transaction_id <> p.transaction_id
    AND h.transaction_ts <= p.transaction_ts
    AND coalesce(h.sequence_number < p.sequence_number, true)
GROUP BY p.transaction_id, p.sequence_number, itself
