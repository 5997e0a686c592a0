-- Without file_count, which depends on the session.
SELECT transaction_date, count(*) AS row_count, sum(amount_usd)::DECIMAL(22, 2) AS total_volume,
    count(DISTINCT merchant_id) AS merchants, min(merchant_id) AS first_merchant_id,
    max(merchant_id) AS last_merchant_id
FROM fct_transactions
GROUP BY 1
