-- uses: mv_chargeback_trends
WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, reason_code,
        sum(chargeback_count)::BIGINT AS chargeback_count,
        coalesce(sum(chargeback_amount), 0)::DECIMAL(22, 2) AS chargeback_amount
    FROM mv_chargeback_trends GROUP BY 1, 2
)
SELECT *, coalesce(chargeback_amount
    / nullif(sum(chargeback_amount) OVER (PARTITION BY month_start), 0), 0) AS amount_share
FROM months
