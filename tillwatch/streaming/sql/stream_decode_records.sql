-- uses: record_payloads, payload_members
WITH fields AS (
    SELECT sequence_number, map(list(field_name), list(as_string)) AS texts,
        max(as_number) FILTER (field_name = 'amount_usd') AS amount
    FROM payload_members GROUP BY 1
), judged AS (
    SELECT *,
        CASE WHEN body IS NULL THEN 'bad_encoding' WHEN NOT is_object THEN 'bad_json'
             WHEN map_contains(texts, 'amount_usd') AND amount IS NULL THEN 'bad_amount'
             ELSE 'ok' END AS status,
        regexp_extract(
            texts['transaction_ts'],
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['clock', 'fraction', 'sign', 'hours', 'minutes']) AS part
    FROM record_payloads LEFT JOIN fields USING (sequence_number)
), events AS (
    SELECT sequence_number,
        if(map_contains(texts, 'transaction_id'), texts['transaction_id'], 'unknown')
            AS transaction_id,
        CASE WHEN part.clock NOT LIKE '0000%' THEN timezone('UTC',
            try_cast(part.clock || left(part.fraction, 7) AS TIMESTAMP)
            - to_hours(coalesce(try_cast(part.sign || part.hours AS INT), 0))
            - to_minutes(coalesce(try_cast(part.sign || part.minutes AS INT), 0)))
        END AS transaction_ts,
        if(map_contains(texts, 'merchant_id'), texts['merchant_id'], '') AS merchant_id,
        texts['card_token'] AS card_token, coalesce(amount, 0) AS amount_usd,
        if(map_contains(texts, 'channel'), texts['channel'], '') AS channel
    FROM judged WHERE status = 'ok'
)
SELECT sequence_number, partition_key, arrival_ts, status, events.* EXCLUDE (sequence_number)
FROM judged LEFT JOIN events USING (sequence_number)
