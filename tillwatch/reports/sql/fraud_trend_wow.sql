-- uses: mv_fraud_overview
WITH days AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date),
                                  INTERVAL 1 DAY))::DATE AS date_key
    FROM mv_fraud_overview
)
SELECT date_key,
    sum(if(date_key = transaction_date, high_risk_count, 0))::BIGINT AS high_risk_count,
    sum(if(date_key - transaction_date <= 6, high_risk_count, 0))::BIGINT AS current_week,
    sum(if(date_key - transaction_date BETWEEN 7 AND 13, high_risk_count, 0))::BIGINT
        AS previous_week,
    coalesce((current_week - previous_week) / nullif(previous_week, 0), 0) AS fraud_trend
FROM days JOIN mv_fraud_overview ON transaction_date <= date_key
GROUP BY 1
