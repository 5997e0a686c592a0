WITH tokens AS (
    SELECT 'bronze_transactions' AS table_name, transaction_id, merchant_id, card_token
    FROM bronze_transactions
    UNION ALL
    SELECT 'fct_transactions', transaction_id, merchant_id, card_token FROM fct_transactions
)
SELECT table_name, transaction_id, merchant_id,
    left(digits, 6) || repeat('*', length(digits) - 10) || right(digits, 4) AS masked_number,
    count(*) AS row_count
FROM (SELECT *, replace(replace(card_token, ' ', ''), '-', '') AS digits FROM tokens)
WHERE regexp_full_match(digits, '[0-9]{13,19}')
GROUP BY ALL
