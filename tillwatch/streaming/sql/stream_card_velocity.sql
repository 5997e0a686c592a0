-- uses: stream_dedup
SELECT p.transaction_id, p.sequence_number, p.card_token, p.transaction_ts,
    count(*) FILTER (seen.transaction_ts >= p.transaction_ts - to_hours(1)) AS txn_count_1h,
    count(*) FILTER (seen.transaction_ts >= p.transaction_ts - to_hours(24)) AS txn_count_24h,
    count(*) FILTER (seen.transaction_ts >= p.transaction_ts - to_hours(168)) AS txn_count_7d
FROM stream_dedup p
JOIN stream_dedup seen ON seen.card_token = p.card_token
    AND seen.sequence_number <= p.sequence_number AND seen.transaction_ts <= p.transaction_ts
GROUP BY 1, 2, 3, 4
