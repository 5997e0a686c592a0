-- uses: stream_scorer_metrics
WITH windows AS (
    SELECT window_start, sum(errors)::DOUBLE AS errors, max(max_lag_ms)::DOUBLE AS age
    FROM stream_scorer_metrics
    GROUP BY 1
), judged (metric_name, window_start, metric_value, breaching) AS (
    SELECT 'errors', window_start, errors, errors > 10 FROM windows
    UNION ALL
    SELECT 'iterator_age_ms', window_start, age, coalesce(age > 300000, false) FROM windows
    UNION ALL
    SELECT 'dead_letter_depth', window_start,
        sum(errors) OVER (PARTITION BY floor(epoch(window_start) / 900) ORDER BY window_start)
            AS depth,
        depth > 100
    FROM windows
)
SELECT j.*,
    j.breaching AND (j.metric_name = 'dead_letter_depth' OR earlier.breaching IS TRUE) AS in_alarm
FROM judged j
LEFT JOIN judged earlier ON earlier.metric_name = j.metric_name
    AND earlier.window_start = j.window_start - to_minutes(5)
