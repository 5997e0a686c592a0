WITH rules (metric_name, kind, threshold, needed, seconds) AS (
    VALUES ('errors', 'sum', 10, 2, 300), ('duration_ms', 'p95', 1000, 3, 300),
        ('iterator_age_ms', 'maximum', 300000, 2, 300), ('write_throttles', 'sum', 5, 3, 300),
        ('read_throttles', 'sum', 5, 2, 300), ('dead_letter_depth', 'maximum', 100, 1, 300),
        ('failed_tasks', 'sum', 0, 1, 3600)
), breaches AS (
    SELECT deployment, metric_name, needed, seconds, floor(epoch(metric_ts) / seconds) AS period,
        CASE kind WHEN 'sum' THEN sum(metric_value) WHEN 'maximum' THEN max(metric_value)
             ELSE list_sort(list(metric_value))[ceil(0.95 * count(*))::BIGINT] END AS statistic
    FROM platform_metrics JOIN rules USING (metric_name)
    WHERE isfinite(metric_value)
    GROUP BY 1, 2, 3, 4, 5, kind, threshold
    HAVING statistic > threshold
), runs AS (
    SELECT *, period - row_number() OVER (PARTITION BY deployment, metric_name ORDER BY period)
        AS run
    FROM breaches
)
SELECT deployment, metric_name, to_timestamp((min(period) + needed) * seconds) AS raised_at,
    to_timestamp((max(period) + 2) * seconds) AS cleared_at, count(*) AS breaching_periods,
    max(statistic) AS peak_value
FROM runs
GROUP BY deployment, metric_name, needed, seconds, run
HAVING count(*) >= needed
