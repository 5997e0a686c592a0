-- uses: scored_records
SELECT shard_id, to_timestamp(floor(epoch(r.arrival_ts) / 300) * 300) AS window_start,
    count(*) AS records, count(decision) AS processed, records - processed AS errors,
    count(*) FILTER (decision = 'approved') AS approved,
    count(*) FILTER (decision = 'held') AS held,
    count(*) FILTER (decision = 'declined') AS declined,
    floor(max(epoch_us(r.arrival_ts) - epoch_us(transaction_ts)) / 1000)::BIGINT AS max_lag_ms
FROM stream_records r LEFT JOIN scored_records USING (sequence_number)
GROUP BY 1, 2
