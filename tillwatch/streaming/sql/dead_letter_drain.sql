-- uses: stream_decode_records
WITH letters AS (
    SELECT sequence_number, r.partition_key, r.arrival_ts, payload_b64, status AS reason,
        to_timestamp((floor(epoch(r.arrival_ts) / 900) + 1) * 900) AS drain_ts
    FROM stream_records r JOIN stream_decode_records USING (sequence_number)
    WHERE status <> 'ok'
)
SELECT *, count(*) OVER (PARTITION BY drain_ts) AS queue_depth, queue_depth > 100 AS depth_alarm
FROM letters
