-- Without the payload, whose spelling is free.
SELECT coalesce(nullif(merchant_id, ''), 'unknown') AS partition_key, transaction_id,
    '2024-10-11T00:00:00' AS transaction_ts,
    CASE WHEN isfinite(amount_usd) THEN amount_usd END AS amount_usd, channel
FROM bronze_transactions
