-- uses: mv_chargeback_trends
WITH days AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date),
                                  INTERVAL 1 DAY))::DATE AS date_key
    FROM mv_chargeback_trends
)
SELECT date_key,
    sum(if(date_key = transaction_date, chargeback_count, 0))::BIGINT AS chargeback_count,
    coalesce(sum(chargeback_count), 0)::BIGINT AS rolling_30d_chargebacks,
    coalesce(sum(chargeback_amount), 0)::DECIMAL(22, 2) AS rolling_30d_amount
FROM days LEFT JOIN mv_chargeback_trends ON transaction_date BETWEEN date_key - 29 AND date_key
GROUP BY 1
