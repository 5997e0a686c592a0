-- uses: mv_fraud_overview, mv_chargeback_trends, dim_date_seed
WITH paid AS (
    SELECT transaction_date AS date_key, sum(total_transactions) AS payments,
        sum(total_volume) AS volume, sum(high_risk_count) AS risky
    FROM mv_fraud_overview GROUP BY 1
), disputed AS (
    SELECT transaction_date AS date_key, sum(chargeback_count) AS cases,
        sum(chargeback_amount) AS amount
    FROM mv_chargeback_trends GROUP BY 1
)
SELECT year, month, is_weekend, quarter, month_name,
    coalesce(sum(payments), 0)::BIGINT AS total_transactions,
    coalesce(sum(volume), 0)::DECIMAL(22, 2) AS total_volume,
    coalesce(sum(risky), 0)::BIGINT AS high_risk_count,
    coalesce(sum(cases), 0)::BIGINT AS chargeback_count,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS chargeback_amount
FROM paid FULL JOIN disputed USING (date_key) JOIN dim_date_seed USING (date_key)
GROUP BY ALL
