-- uses: fraud_alerts_load, stream_fraud_alerts
SELECT * FROM fraud_alerts_load
UNION ALL BY NAME
SELECT * EXCLUDE (merchant_id), alert_ts AS ingestion_ts FROM stream_fraud_alerts
