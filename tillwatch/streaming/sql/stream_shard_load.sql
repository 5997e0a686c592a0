WITH sized AS (
    SELECT shard_id, partition_key, epoch_us(arrival_ts) // 1000000 AS second,
        timezone('UTC', date_trunc('hour', timezone('UTC', arrival_ts))) AS hour_start,
        strlen(rtrim(payload_b64, '=')) * 3 // 4 + strlen(partition_key) AS size
    FROM stream_records
), by_second AS (
    SELECT shard_id, hour_start, sum(n)::BIGINT AS records, sum(size)::BIGINT AS bytes,
        max(n) AS peak_records_per_second, max(size)::BIGINT AS peak_bytes_per_second,
        greatest(max(n) / 1000, max(size) / 1048576) AS peak_utilization
    FROM (SELECT shard_id, hour_start, count(*) AS n, sum(size) AS size
          FROM sized GROUP BY 1, 2, second)
    GROUP BY 1, 2
), by_key AS (
    SELECT shard_id, hour_start, partition_key AS busiest_key, count(*) AS n
    FROM sized
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY shard_id, hour_start ORDER BY n DESC, busiest_key) = 1
)
SELECT by_second.*, busiest_key, n / records AS busiest_key_share
FROM by_second JOIN by_key USING (shard_id, hour_start)
