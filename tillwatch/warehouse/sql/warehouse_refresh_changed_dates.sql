-- The views as a full refresh over the loaded facts would leave them.
-- uses: warehouse_load, chargebacks_load
WITH recent AS (
    SELECT * FROM warehouse_load WHERE transaction_date >= DATE '2024-10-01' - 90
), described (view_name, row_count, first_date, last_date, total_count, total_amount) AS (
    SELECT 'mv_fraud_overview',
        count(DISTINCT (transaction_date, category_name, risk_tier, channel)),
        min(transaction_date), max(transaction_date), count(*), sum(amount_usd)
    FROM recent JOIN dim_merchants USING (merchant_id)
    WHERE is_current
    UNION ALL
    SELECT 'mv_chargeback_trends', count(DISTINCT (transaction_date, country_code, reason_code)),
        min(transaction_date), max(transaction_date), count(*), sum(c.amount_usd)
    FROM warehouse_load JOIN chargebacks_load c USING (transaction_id)
    WHERE transaction_date >= DATE '2024-10-01' - 180
    UNION ALL
    SELECT 'mv_daily_kpis', count(DISTINCT transaction_date),
        min(transaction_date), max(transaction_date), count(*), sum(amount_usd)
    FROM recent
)
SELECT * REPLACE (coalesce(total_amount, 0)::DECIMAL(22, 2) AS total_amount) FROM described
