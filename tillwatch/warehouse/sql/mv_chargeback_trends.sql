-- uses: chargebacks_load
SELECT transaction_date, country_code, reason_code, count(*) AS chargeback_count,
    sum(c.amount_usd)::DECIMAL(22, 2) AS chargeback_amount, avg(days_to_file) AS avg_days_to_file,
    median(days_to_file::DOUBLE) AS median_days_to_file
FROM chargebacks_load c JOIN fct_transactions USING (transaction_id)
WHERE transaction_date >= DATE '2024-08-01' - 180
GROUP BY ALL
