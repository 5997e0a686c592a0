-- uses: chargebacks_load
WITH aged AS (
    SELECT *, (DATE '2024-08-01' - transaction_date)::INT AS age_days FROM fct_transactions
), known AS (
    SELECT age_days, c.amount_usd, chargeback_date - transaction_date AS lag_days
    FROM chargebacks_load c JOIN aged USING (transaction_id)
    WHERE chargeback_date <= DATE '2024-08-01' AND lag_days BETWEEN 0 AND 45
), young AS (
    SELECT transaction_date, age_days, sum(amount_usd)::DECIMAL(22, 2) AS total_volume
    FROM aged WHERE age_days BETWEEN 0 AND 44 GROUP BY 1, 2
), rated AS (
    SELECT *,
        coalesce((SELECT sum(amount_usd) FROM known WHERE known.age_days = young.age_days),
                 0)::DECIMAL(22, 2) AS filed_amount,
        coalesce((SELECT sum(amount_usd) FROM known
                  WHERE known.age_days >= 45 AND lag_days > young.age_days)
                 / (SELECT nullif(sum(amount_usd), 0) FROM aged WHERE aged.age_days >= 45),
                 0) AS remaining_rate
    FROM young
)
SELECT *, total_volume * remaining_rate AS provision FROM rated
