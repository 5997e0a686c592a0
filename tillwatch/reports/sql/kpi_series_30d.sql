-- uses: mv_daily_kpis
WITH days AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date),
                                  INTERVAL 1 DAY))::DATE AS date_key
    FROM mv_daily_kpis
), series AS (
    SELECT date_key, coalesce(total_transactions, 0) AS total_transactions,
        coalesce(total_volume, 0)::DECIMAL(22, 2) AS total_volume, fraud_rate, detection_rate,
        avg_latency_ms
    FROM days LEFT JOIN mv_daily_kpis ON transaction_date = date_key
)
SELECT *, avg(total_transactions) OVER recent AS transactions_30d,
    avg(total_volume) OVER recent AS volume_30d,
    avg(detection_rate) OVER recent AS detection_rate_30d,
    avg(avg_latency_ms) OVER recent AS latency_30d
FROM series
WINDOW recent AS (ORDER BY date_key ROWS 29 PRECEDING)
