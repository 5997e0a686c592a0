-- uses: stream_card_velocity
WITH both_counts AS (
    SELECT timezone('UTC', transaction_ts)::DATE AS transaction_date,
        [txn_count_1h, txn_count_24h, txn_count_7d] AS known,
        [count(*) OVER (card RANGE 3600000000 PRECEDING),
         count(*) OVER (card RANGE 24 * 3600000000 PRECEDING),
         count(*) OVER (card RANGE 168 * 3600000000 PRECEDING)] AS complete
    FROM stream_card_velocity
    WINDOW card AS (PARTITION BY card_token ORDER BY epoch_us(transaction_ts))
), features AS (
    SELECT transaction_date, unnest(['txn_count_1h', 'txn_count_24h', 'txn_count_7d']) AS feature,
        unnest(known) AS online, unnest(complete) AS offline
    FROM both_counts
)
SELECT transaction_date, feature, count(*) AS total_transactions,
    count(*) FILTER (online <> offline) AS differing, differing / total_transactions AS drift_share,
    avg(online) AS online_mean, avg(offline) AS offline_mean, max(offline - online) AS max_gap
FROM features
GROUP BY 1, 2
