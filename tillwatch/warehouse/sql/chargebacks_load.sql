SELECT * FROM chargeback_feed
QUALIFY row_number() OVER (
    PARTITION BY chargeback_id
    ORDER BY ingestion_ts, transaction_id, chargeback_date, reason_code, amount_usd, status,
        resolution_date, days_to_file) = 1
