-- uses: stream_decode_records
SELECT transaction_id, sequence_number, arrival_ts, transaction_ts, merchant_id, card_token,
    amount_usd, channel
FROM stream_decode_records
WHERE status = 'ok' AND transaction_id NOT IN ('', 'unknown')
QUALIFY sequence_number = min(sequence_number) OVER (PARTITION BY transaction_id)
