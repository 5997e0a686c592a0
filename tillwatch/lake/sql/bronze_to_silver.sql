-- uses: kept_bronze
SELECT transaction_id, instant AS transaction_ts, merchant_id, card_token,
    greatest(amount_usd, 0) AS amount_usd, coalesce(currency_code, 'USD') AS currency_code,
    transaction_type, lower(trim(channel, ' ')) AS channel, country_code, fraud_score,
    fraud_decision, is_fraudulent, coalesce(processing_latency_ms, 0) AS processing_latency_ms,
    transaction_date, TIMESTAMPTZ '2024-10-01 02:00:00+00' AS ingestion_ts
FROM kept_bronze
