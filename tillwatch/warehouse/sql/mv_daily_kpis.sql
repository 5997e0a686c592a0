SELECT transaction_date, count(*) AS total_transactions,
    sum(amount_usd)::DECIMAL(22, 2) AS total_volume, count(*) FILTER (is_fraudulent) AS fraud_count,
    fraud_count / total_transactions AS fraud_rate,
    count(*) FILTER (is_fraudulent AND fraud_decision IN ('held', 'declined'))
        / nullif(fraud_count, 0) AS detection_rate,
    avg(processing_latency_ms) AS avg_latency_ms
FROM fct_transactions
WHERE transaction_date >= DATE '2024-08-01' - 90
GROUP BY 1
