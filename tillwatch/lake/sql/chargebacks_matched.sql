-- uses: bronze_to_silver, chargebacks_load
WITH payments AS (
    SELECT transaction_id, transaction_date, merchant_id, channel FROM fct_transactions
    UNION ALL
    SELECT transaction_id, transaction_date, merchant_id, channel FROM bronze_to_silver
    WHERE transaction_id NOT IN (SELECT transaction_id FROM fct_transactions)
)
SELECT chargeback_id, transaction_id, chargeback_date, reason_code, amount_usd, transaction_date,
    merchant_id, channel, (chargeback_date - transaction_date)::INT AS days_to_file,
    CASE WHEN transaction_date IS NULL THEN 'no_transaction'
         WHEN chargeback_date < transaction_date THEN 'early'
         WHEN chargeback_date > transaction_date + 45 THEN 'late'
         ELSE 'matched' END AS match_status
FROM chargebacks_load LEFT JOIN payments USING (transaction_id)
