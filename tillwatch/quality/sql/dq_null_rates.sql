WITH flags AS (
    SELECT timezone('UTC', arrival_ts)::DATE AS arrival_date,
        COLUMNS(* EXCLUDE (arrival_ts)) IS NULL
    FROM bronze_transactions
)
SELECT arrival_date, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
    null_count / row_count AS null_share,
    CASE WHEN column_name IN ('transaction_id', 'transaction_ts', 'merchant_id', 'card_token',
                              'amount_usd') THEN 0
         WHEN column_name = 'fraud_score' THEN 0.05 ELSE 0.01 END::DOUBLE AS threshold,
    null_share <= threshold AS passed, if(threshold < 0.05, 'critical', 'warning') AS severity
FROM flags UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE (arrival_date))))
GROUP BY 1, 2
