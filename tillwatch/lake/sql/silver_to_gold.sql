-- uses: bronze_to_silver, fraud_summary_daily, merchant_risk_profiles, kpi_daily
SELECT table_name, row_count,
    (SELECT count(*) FROM bronze_to_silver) AS total_transactions,
    (SELECT coalesce(sum(amount_usd), 0) FROM bronze_to_silver) AS total_volume,
    (SELECT count(*) FROM bronze_to_silver WHERE is_fraudulent) AS fraud_count
FROM (SELECT 'fraud_summary_daily' AS table_name, count(*) AS row_count FROM fraud_summary_daily
      UNION ALL SELECT 'merchant_risk_profiles', count(*) FROM merchant_risk_profiles
      UNION ALL SELECT 'kpi_daily', count(*) FROM kpi_daily)
