-- uses: chargebacks_load, fraud_alerts_load, card_bins_reload
WITH resolved AS (
    SELECT 'payment_to_merchant' AS relationship,
        merchant_id AS reference, merchant_id IN (SELECT merchant_id FROM dim_merchants) AS found
    FROM fct_transactions
    UNION ALL
    SELECT 'payment_to_current_merchant', merchant_id,
        merchant_id IN (SELECT merchant_id FROM dim_merchants WHERE is_current)
    FROM fct_transactions
    UNION ALL
    SELECT 'payment_to_card_bin', prefix, prefix IN (SELECT bin_prefix FROM card_bins_reload)
    FROM (SELECT regexp_extract(card_token, '^tok_([0-9]{6})_', 1) AS prefix FROM fct_transactions)
    UNION ALL
    SELECT 'payment_to_date', transaction_date::VARCHAR,
        year(transaction_date) BETWEEN 2020 AND 2030
    FROM fct_transactions
    UNION ALL
    SELECT 'chargeback_to_payment', transaction_id,
        transaction_id IN (SELECT transaction_id FROM fct_transactions)
    FROM chargebacks_load
    UNION ALL
    SELECT 'alert_to_payment', transaction_id,
        transaction_id IN (SELECT transaction_id FROM fct_transactions)
    FROM fraud_alerts_load
)
SELECT relationship, count(found) AS row_count, count(*) FILTER (NOT found) AS orphan_rows,
    count(DISTINCT reference) FILTER (NOT found) AS orphan_keys,
    coalesce(orphan_rows / nullif(row_count, 0), 0) AS orphan_share, orphan_rows = 0 AS passed
FROM unnest(['payment_to_merchant', 'payment_to_current_merchant', 'payment_to_card_bin',
    'payment_to_date', 'chargeback_to_payment', 'alert_to_payment']) AS checked(relationship)
LEFT JOIN resolved USING (relationship)
GROUP BY relationship
