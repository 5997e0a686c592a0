-- The percentiles are exact here; the job's sketch agrees while windows have under 5,000 points.
SELECT deployment, metric_name, to_timestamp(floor(epoch(metric_ts) / 300) * 300) AS window_start,
    count(*) AS sample_count, sum(metric_value) AS value_sum, max(metric_value) AS value_max,
    quantile_disc(metric_value, 0.5) AS p50, quantile_disc(metric_value, 0.95) AS p95,
    quantile_disc(metric_value, 0.99) AS p99
FROM platform_metrics
WHERE isfinite(metric_value)
GROUP BY ALL
