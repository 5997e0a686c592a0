-- uses: bronze_to_silver
WITH texts AS (
    SELECT transaction_id,
        unnest(['transaction_id', 'merchant_id', 'card_token', 'currency_code', 'transaction_type',
                'channel', 'country_code', 'fraud_decision']) AS column_name,
        unnest([transaction_id, merchant_id, card_token, currency_code, transaction_type,
                channel, country_code, fraud_decision]) AS content,
        unnest([36, 20, 64, 3, 20, 20, 2, 20]) AS width
    FROM bronze_to_silver
)
SELECT transaction_id, column_name, 'too_long' AS reason, strlen(content)::INT AS byte_length
FROM texts WHERE strlen(content) > width
UNION ALL
SELECT transaction_id, 'amount_usd', 'overflow', NULL FROM bronze_to_silver
WHERE amount_usd >= 9999999999.995
UNION ALL
SELECT transaction_id, 'fraud_score', 'overflow', NULL FROM bronze_to_silver
WHERE abs(fraud_score) >= 9.99995
