SELECT transaction_id, transaction_date, merchant_id, f.amount_usd,
    f.is_fraudulent AS was_fraudulent, true AS chargeback_flag, true AS is_fraudulent,
    count(DISTINCT chargeback_id) AS chargeback_count
FROM fct_transactions f JOIN chargeback_feed USING (transaction_id)
WHERE NOT f.chargeback_flag
GROUP BY 1, 2, 3, 4, 5
