-- uses: fraud_alerts_load, stream_fraud_alerts
SELECT *, 'feed' AS source FROM fraud_alerts_load
UNION ALL BY NAME
SELECT * EXCLUDE (merchant_id), TIMESTAMPTZ '2024-10-11 00:00:00+00' AS ingestion_ts,
    'stream' AS source
FROM stream_fraud_alerts
WHERE strlen(transaction_id) <= 36
