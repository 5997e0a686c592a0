-- uses: mv_chargeback_trends
WITH dated AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS paid_in FROM mv_chargeback_trends
), months AS (
    SELECT unnest(generate_series(min(paid_in), max(paid_in), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM dated
), amounts AS (
    SELECT month_start,
        coalesce(sum(chargeback_amount) FILTER (paid_in = month_start), 0)::DECIMAL(22, 2)
            AS chargeback_amount,
        coalesce(sum(chargeback_amount) FILTER (paid_in = month_start - INTERVAL 1 MONTH),
                 0)::DECIMAL(22, 2) AS previous_amount,
        coalesce(sum(chargeback_amount) FILTER (last_day(month_start) - transaction_date <= 89),
                 0)::DECIMAL(22, 2) AS amount_90d
    FROM months JOIN dated ON paid_in <= month_start
    GROUP BY 1
)
SELECT *,
    coalesce((chargeback_amount - previous_amount) / nullif(previous_amount, 0), 0) AS mom_growth,
    amount_90d / 3 * (1 + mom_growth) AS forecast_next_month
FROM amounts
