-- uses: stream_decode_records
WITH breaches AS (
    SELECT floor(epoch(arrival_ts) / 300) AS period, count(*)::DOUBLE AS errors
    FROM stream_decode_records WHERE status <> 'ok' GROUP BY 1
)
SELECT 'tillwatch' AS deployment, 'errors' AS metric_name,
    to_timestamp((min(period) + 1) * 300) AS raised_at,
    to_timestamp((max(period) + 2) * 300) AS cleared_at,
    count(*) AS breaching_periods, max(errors) AS peak_value
FROM (SELECT *, period - row_number() OVER (ORDER BY period) AS run FROM breaches)
GROUP BY run
