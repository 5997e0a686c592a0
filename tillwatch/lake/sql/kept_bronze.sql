-- The valid bronze row that stands for each payment.
-- uses: judged_bronze
SELECT *, timezone('UTC', instant)::DATE AS transaction_date
FROM (SELECT * REPLACE (CASE WHEN isfinite(fraud_score) THEN fraud_score END AS fraud_score)
      FROM judged_bronze WHERE reason IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY instant, arrival_ts, transaction_ts, merchant_id, card_token, amount_usd,
        currency_code, transaction_type, channel, country_code, fraud_score, fraud_decision,
        is_fraudulent, processing_latency_ms) = 1
