-- Without the free text in details.
-- uses: kpi_daily, merchant_risk_profiles
WITH results (name, passed, severity, actual, threshold) AS (
    SELECT 'kpi_daily_row_count', count(*) >= 1, 'critical', count(*), 1 FROM kpi_daily
    UNION ALL
    SELECT 'kpi_daily_fraud_detection_rate_nulls',
        count(*) > 0 AND count(*) = count(fraud_detection_rate), 'critical',
        avg((fraud_detection_rate IS NULL)::INT), 0 FROM kpi_daily
    UNION ALL
    SELECT 'kpi_daily_fraud_detection_rate_range',
        count(*) FILTER (fraud_detection_rate NOT BETWEEN 0 AND 1) = 0, 'warning',
        max(fraud_detection_rate), 1 FROM kpi_daily
    UNION ALL
    SELECT 'kpi_daily_false_positive_rate_range',
        count(*) FILTER (false_positive_rate NOT BETWEEN 0 AND 1) = 0, 'warning',
        max(false_positive_rate), 1 FROM kpi_daily
    UNION ALL
    SELECT 'merchant_risk_profiles_row_count', count(*) >= 1, 'critical', count(*), 1
    FROM merchant_risk_profiles
    UNION ALL
    SELECT 'merchant_risk_profiles_merchant_id_unique', count(*) = count(DISTINCT merchant_id),
        'critical', count(*) - count(DISTINCT merchant_id), 0 FROM merchant_risk_profiles
)
SELECT name, passed, severity, coalesce(actual, 0)::DOUBLE AS actual_value,
    threshold::DOUBLE AS threshold
FROM results
