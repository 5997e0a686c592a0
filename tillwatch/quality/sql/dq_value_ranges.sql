WITH numbers AS (
    SELECT timezone('UTC', arrival_ts)::DATE AS arrival_date,
        unnest(['amount_usd', 'fraud_score', 'processing_latency_ms']) AS column_name,
        nullif(unnest([amount_usd, fraud_score, processing_latency_ms]), 'NaN'::DOUBLE) AS number,
        unnest([99999.99, 1, NULL]) AS highest
    FROM bronze_transactions
)
SELECT arrival_date, column_name, min(number) AS min_value, max(number) AS max_value,
    count(*) FILTER (number < 0) AS below_count, count(*) FILTER (number > highest) AS above_count,
    below_count = 0 AND above_count = 0 AS passed, 'warning' AS severity
FROM numbers
GROUP BY 1, 2
