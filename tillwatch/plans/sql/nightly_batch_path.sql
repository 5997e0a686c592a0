-- uses: daily_run, enrich_transactions, chargebacks_matched, fraud_summary_daily
-- uses: fraud_scores_daily, merchant_risk_profiles, merchant_risk_30d, kpi_daily, dim_date_seed
-- uses: card_bins_reload, merchant_scd2_merge, warehouse_load, chargebacks_load, fraud_alerts_load
WITH recent AS (
    SELECT * FROM warehouse_load WHERE transaction_date >= DATE '2024-10-01' - 90
), overview AS (
    SELECT sum(amount_usd) FILTER (chargeback_flag) AS amount
    FROM recent JOIN merchant_scd2_merge USING (merchant_id)
    WHERE is_current
    GROUP BY transaction_date, category_name, risk_tier, channel
), trends AS (
    SELECT transaction_date, date_trunc('month', transaction_date) AS paid_in,
        sum(c.amount_usd) AS amount
    FROM chargebacks_load c JOIN warehouse_load USING (transaction_id)
    WHERE transaction_date >= DATE '2024-10-01' - 180
    GROUP BY transaction_date, country_code, reason_code
), months AS (
    SELECT unnest(generate_series(min(paid_in), max(paid_in), INTERVAL 1 MONTH))::DATE AS first_day
    FROM trends
), forecast AS (
    SELECT coalesce(sum(amount) FILTER (paid_in = first_day), 0) AS latest,
        sum(amount) FILTER (paid_in = first_day - INTERVAL 1 MONTH) AS previous,
        sum(amount) FILTER (last_day(first_day) - transaction_date <= 89) / 3
            * coalesce(latest / nullif(previous, 0), 1) AS next_month
    FROM months JOIN trends ON paid_in <= first_day
    GROUP BY first_day
), totals (step, table_name, size, control) AS (
    SELECT 2, 'bronze_to_silver', count(*), sum(amount_usd) FROM bronze_to_silver
    UNION ALL SELECT 4, 'fraud_summary_daily', count(*), sum(total_volume) FROM fraud_summary_daily
    UNION ALL SELECT 4, 'merchant_risk_profiles', count(*), sum(total_volume)
        FROM merchant_risk_profiles
    UNION ALL SELECT 4, 'kpi_daily', count(*), sum(total_volume) FROM kpi_daily
    UNION ALL SELECT 6, 'warehouse_load', count(*), sum(amount_usd) FROM warehouse_load
    UNION ALL SELECT 6, 'chargebacks_load', count(*), sum(amount_usd) FROM chargebacks_load
    UNION ALL SELECT 7, 'fraud_alerts_load', count(*), sum(fraud_score) FROM fraud_alerts_load
    UNION ALL SELECT 8, 'dim_date_seed', count(*), 0 FROM dim_date_seed
    UNION ALL SELECT 8, 'card_bins_reload', count(*), 0 FROM card_bins_reload
    UNION ALL SELECT 8, 'merchant_scd2_merge', count(*), 0 FROM merchant_scd2_merge
    UNION ALL SELECT 8, 'mv_fraud_overview', count(*), sum(amount) FROM overview
    UNION ALL SELECT 8, 'mv_chargeback_trends', count(*), sum(amount) FROM trends
    UNION ALL SELECT 8, 'mv_daily_kpis', count(DISTINCT transaction_date), count_if(is_fraudulent)
        FROM recent
    UNION ALL SELECT 8, 'enrich_transactions', count(*), sum(txn_count_7d) FROM enrich_transactions
    UNION ALL SELECT 8, 'chargebacks_matched', count(*), sum(days_to_file) FROM chargebacks_matched
    UNION ALL SELECT 8, 'fraud_scores_daily', count(*), sum(total_volume) FROM fraud_scores_daily
    UNION ALL SELECT 8, 'merchant_risk_30d', count(*), sum(total_volume) FROM merchant_risk_30d
    UNION ALL SELECT 8, 'chargeback_forecast', count(*), sum(next_month) FROM forecast
)
SELECT table_name, status = 'success' AS written, if(written, size, NULL) AS row_count,
    if(written, coalesce(control, 0), NULL)::DOUBLE AS control_total
FROM totals JOIN daily_run USING (step)
