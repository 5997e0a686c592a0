-- uses: record_payloads, payload_members
WITH judged AS (
    SELECT *,
        CASE WHEN field_name IN ('amount_usd', 'fraud_score') THEN as_number IS NOT NULL
             WHEN field_name = 'is_fraudulent' THEN json_type = 'boolean'
             WHEN field_name = 'processing_latency_ms' THEN as_int IS NOT NULL
             WHEN field_name IN ('transaction_id', 'transaction_ts', 'merchant_id', 'card_token',
                                 'currency_code', 'transaction_type', 'channel', 'country_code',
                                 'fraud_decision') THEN json_type = 'string' END AS fits
    FROM payload_members
)
SELECT sequence_number, NOT is_object AS corrupt,
    max(as_string) FILTER (field_name = 'transaction_id') AS transaction_id,
    max(as_string) FILTER (field_name = 'transaction_ts') AS transaction_ts,
    max(as_string) FILTER (field_name = 'merchant_id') AS merchant_id,
    max(as_string) FILTER (field_name = 'card_token') AS card_token,
    max(as_number) FILTER (field_name = 'amount_usd') AS amount_usd,
    max(as_string) FILTER (field_name = 'currency_code') AS currency_code,
    max(as_string) FILTER (field_name = 'transaction_type') AS transaction_type,
    max(as_string) FILTER (field_name = 'channel') AS channel,
    max(as_string) FILTER (field_name = 'country_code') AS country_code,
    max(as_number) FILTER (field_name = 'fraud_score') AS fraud_score,
    max(as_string) FILTER (field_name = 'fraud_decision') AS fraud_decision,
    max(as_boolean) FILTER (field_name = 'is_fraudulent') AS is_fraudulent,
    max(as_int) FILTER (field_name = 'processing_latency_ms') AS processing_latency_ms,
    CASE WHEN is_object THEN (count(*) FILTER (NOT fits AND json_type <> 'null'))::INT
    END AS mistyped_fields,
    CASE WHEN is_object
         THEN coalesce(string_agg(field_name, ',' ORDER BY field_name) FILTER (fits IS NULL), '')
    END AS dropped_fields
FROM record_payloads LEFT JOIN judged USING (sequence_number)
GROUP BY sequence_number, is_object
