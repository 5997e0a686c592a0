-- uses: chargebacks_load
WITH countries AS (
    SELECT country_code, count(*) AS payments, sum(amount_usd) AS volume,
        coalesce(sum(cases), 0) AS cases, coalesce(sum(amount), 0) AS amount
    FROM fct_transactions
    LEFT JOIN (SELECT transaction_id, count(*) AS cases, sum(amount_usd) AS amount
               FROM chargebacks_load GROUP BY 1) USING (transaction_id)
    GROUP BY 1
)
SELECT user_email, c.country_code,
    max(payments) FILTER (user_role <> 'finance') AS total_transactions,
    (max(volume) FILTER (user_role <> 'finance'))::DECIMAL(22, 2) AS total_volume,
    max(cases)::BIGINT AS chargeback_count, max(amount)::DECIMAL(22, 2) AS chargeback_amount
FROM report_users u
JOIN countries c ON user_role IN ('fraud_analyst', 'finance')
    OR (user_role = 'regional_manager' AND u.country_code = c.country_code)
WHERE user_email IS NOT NULL
GROUP BY 1, 2
