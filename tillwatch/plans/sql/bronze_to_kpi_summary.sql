-- uses: kpi_daily
SELECT count(*) AS days_processed,
    coalesce(sum(total_transactions), 0)::BIGINT AS total_transactions,
    coalesce(sum(total_volume), 0) AS total_volume, avg(fraud_detection_rate) AS avg_detection_rate,
    avg(false_positive_rate) AS avg_false_positive_rate,
    avg(chargeback_rate) AS avg_chargeback_rate,
    sum(actual_fraud_count) / sum(total_transactions) AS fraud_rate
FROM kpi_daily
