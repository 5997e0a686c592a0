-- With the true percentiles in place of the approximate ones.
SELECT ['day_channel', 'day', 'channel', 'all'][1 + grouping(transaction_date, channel)] AS grain,
    transaction_date, channel, count(*) AS sample_count, max(processing_latency_ms) AS max_ms,
    count(*) FILTER (processing_latency_ms >= 3000) AS over_target,
    quantile_disc(processing_latency_ms, 0.5) AS p50_ms,
    quantile_disc(processing_latency_ms, 0.95) AS p95_ms,
    quantile_disc(processing_latency_ms, 0.99) AS p99_ms
FROM fct_transactions
WHERE processing_latency_ms IS NOT NULL
GROUP BY CUBE (transaction_date, channel)
HAVING count(*) > 0
