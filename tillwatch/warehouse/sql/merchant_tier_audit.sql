WITH changes AS (
    SELECT merchant_sk, merchant_id, effective_from AS changed_on,
        lag(risk_tier) OVER history AS old_tier, risk_tier AS new_tier
    FROM dim_merchants
    WINDOW history AS (PARTITION BY merchant_id ORDER BY effective_from, merchant_sk)
    QUALIFY row_number() OVER history > 1 AND old_tier IS DISTINCT FROM new_tier
)
SELECT changes.*,
    count(*) FILTER (changed_on - transaction_date BETWEEN 1 AND 30) AS transactions_before,
    count(*) FILTER (changed_on - transaction_date BETWEEN 1 AND 30 AND is_fraudulent)
        AS fraud_before,
    count(*) FILTER (transaction_date - changed_on BETWEEN 0 AND 29) AS transactions_after,
    count(*) FILTER (transaction_date - changed_on BETWEEN 0 AND 29 AND is_fraudulent)
        AS fraud_after
FROM changes LEFT JOIN fct_transactions USING (merchant_id)
GROUP BY 1, 2, 3, 4, 5
