-- uses: bronze_to_silver, warehouse_staging_rejects
WITH judged AS (
    SELECT s.transaction_date,
        s.transaction_id IN (SELECT transaction_id FROM warehouse_staging_rejects) AS rejected,
        f.transaction_id IS NOT NULL AS is_stored,
        try_cast(s.amount_usd::VARCHAR AS DECIMAL(12, 2)) AS amount,
        (s.transaction_ts <> f.transaction_ts OR s.merchant_id <> f.merchant_id
            OR s.card_token <> f.card_token OR amount <> f.amount_usd
            OR s.transaction_date <> f.transaction_date
            OR try_cast(s.fraud_score::VARCHAR AS DECIMAL(5, 4)) IS DISTINCT FROM f.fraud_score
            OR s.processing_latency_ms IS DISTINCT FROM f.processing_latency_ms
            OR [s.currency_code, s.transaction_type, s.channel, s.country_code, s.fraud_decision]
                IS DISTINCT FROM
                [f.currency_code, f.transaction_type, f.channel, f.country_code, f.fraud_decision]
        ) AND is_stored AS differs
    FROM bronze_to_silver s LEFT JOIN fct_transactions f ON f.transaction_id = s.transaction_id
)
SELECT transaction_date, count(*) AS silver_rows, count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (NOT rejected AND is_stored) AS loaded_rows,
    count(*) FILTER (NOT rejected AND differs) AS conflicting_rows,
    count(*) FILTER (NOT rejected AND NOT is_stored) AS pending_rows,
    coalesce(sum(amount) FILTER (NOT rejected AND NOT is_stored), 0)::DECIMAL(22, 2)
        AS pending_volume
FROM judged
GROUP BY 1
