-- uses: kept_bronze
SELECT transaction_date, count(*) AS total_transactions, count(*) FILTER (delay <= 900) AS on_time,
    on_time / total_transactions AS on_time_share, count(*) FILTER (delay < 0) AS ahead_of_clock,
    count(*) FILTER (timezone('UTC', arrival_ts) > transaction_date + INTERVAL 26 HOURS)
        AS missed_nightly_run,
    floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT *, (epoch_us(arrival_ts) - epoch_us(instant)) / 1e6 AS delay FROM kept_bronze)
GROUP BY 1
