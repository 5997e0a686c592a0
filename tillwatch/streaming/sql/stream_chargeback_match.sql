SELECT DISTINCT chargeback_id, transaction_id, chargeback_date, transaction_date, merchant_id,
    f.amount_usd AS payment_amount, (chargeback_date - transaction_date)::INT AS days_to_file
FROM chargeback_feed JOIN fct_transactions f USING (transaction_id)
WHERE chargeback_date - transaction_date BETWEEN 0 AND 45
