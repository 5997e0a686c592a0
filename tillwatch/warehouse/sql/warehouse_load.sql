-- uses: bronze_to_silver, warehouse_staging_rejects
WITH loaded AS (
    SELECT * FROM fct_transactions
    UNION ALL BY NAME
    SELECT * REPLACE (try_cast(amount_usd::VARCHAR AS DECIMAL(12, 2)) AS amount_usd,
                      try_cast(fraud_score::VARCHAR AS DECIMAL(5, 4)) AS fraud_score),
        false AS chargeback_flag
    FROM bronze_to_silver
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fct_transactions)
        AND transaction_id NOT IN (SELECT transaction_id FROM warehouse_staging_rejects)
), judged AS (
    SELECT *, chargeback_flag IS FALSE
        AND transaction_id IN (SELECT transaction_id FROM chargeback_feed) AS turns
    FROM loaded
)
SELECT * EXCLUDE (turns)
    REPLACE (is_fraudulent OR turns AS is_fraudulent, chargeback_flag OR turns AS chargeback_flag)
FROM judged
