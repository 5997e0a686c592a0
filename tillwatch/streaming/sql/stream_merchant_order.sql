-- uses: stream_decode_records
SELECT sequence_number, partition_key, transaction_ts, row_number() OVER turn AS key_position,
    max(transaction_ts) OVER (turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS latest_before,
    coalesce(transaction_ts < latest_before, false) AS out_of_order
FROM stream_decode_records
WHERE transaction_ts IS NOT NULL
WINDOW turn AS (PARTITION BY partition_key ORDER BY sequence_number)
