-- uses: judged_bronze, bronze_to_silver
WITH touched AS (
    SELECT timezone('UTC', instant)::DATE AS transaction_date, count(*) AS window_rows
    FROM judged_bronze
    WHERE reason IS NULL AND timezone('UTC', arrival_ts)::DATE = DATE '2024-09-02'
    GROUP BY 1
)
SELECT transaction_date, window_rows, count(transaction_id) AS silver_rows,
    coalesce(sum(amount_usd), 0) AS total_volume
FROM touched LEFT JOIN bronze_to_silver USING (transaction_date)
GROUP BY 1, 2
