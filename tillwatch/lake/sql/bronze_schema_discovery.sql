-- uses: record_payloads, payload_members
WITH registered (field_name, expected) AS (
    VALUES ('transaction_id', 'string'), ('transaction_ts', 'string'), ('merchant_id', 'string'),
        ('card_token', 'string'), ('amount_usd', 'number'), ('currency_code', 'string'),
        ('transaction_type', 'string'), ('channel', 'string'), ('country_code', 'string'),
        ('fraud_score', 'number'), ('fraud_decision', 'string'), ('is_fraudulent', 'boolean'),
        ('processing_latency_ms', 'number')
), objects AS (
    SELECT sequence_number, timezone('UTC', arrival_ts)::DATE AS arrived
    FROM record_payloads WHERE is_object
), seen AS (
    SELECT field_name, json_type, count(*) AS records, min(arrived) AS first_seen,
        max(arrived) AS last_seen
    FROM payload_members JOIN objects USING (sequence_number)
    GROUP BY 1, 2
)
SELECT field_name, coalesce(json_type, 'absent') AS json_type, coalesce(records, 0) AS records,
    first_seen, last_seen,
    CASE WHEN expected IS NULL THEN 'added'
         WHEN seen.json_type NOT IN ('null', expected) THEN 'retyped'
         WHEN field_name NOT IN (SELECT field_name FROM seen
                                 WHERE last_seen = (SELECT max(arrived) FROM objects))
             THEN 'removed'
         ELSE 'unchanged' END AS drift
FROM seen FULL JOIN registered USING (field_name)
