-- Without the free text in details.
-- uses: bronze_to_silver
WITH silver AS (
    SELECT * FROM bronze_to_silver
), null_shares AS (
    SELECT count(*) > 0 AS filled,
        unnest(['transaction_id', 'merchant_id', 'amount_usd', 'fraud_score']) AS column_name,
        unnest([avg((transaction_id IS NULL)::INT), avg((merchant_id IS NULL)::INT),
                avg((amount_usd IS NULL)::INT), avg((fraud_score IS NULL)::INT)]) AS actual,
        unnest([0, 0, 0, 0.05]) AS allowed
    FROM silver
), results (ending, passed, severity, actual, threshold) AS (
    SELECT 'row_count', count(*) >= 1000, 'critical', count(*), 1000 FROM silver
    UNION ALL
    SELECT 'transaction_id_unique', count(*) = count(DISTINCT transaction_id), 'critical',
        count(*) - count(DISTINCT transaction_id), 0 FROM silver
    UNION ALL
    SELECT column_name || '_nulls', filled AND actual <= allowed,
        if(filled AND allowed > 0, 'warning', 'critical'), actual, if(filled, allowed, 0)
    FROM null_shares
    UNION ALL
    SELECT 'channel_valid_values', count(*) = 0, 'warning', count(DISTINCT channel), 0
    FROM silver WHERE channel NOT IN ('online', 'pos', 'mobile', 'phone')
    UNION ALL
    SELECT 'fraud_decision_valid_values', count(*) = 0, 'warning', count(DISTINCT fraud_decision), 0
    FROM silver WHERE fraud_decision NOT IN ('approved', 'held', 'declined')
    UNION ALL
    SELECT 'amount_usd_range', count(*) FILTER (amount_usd NOT BETWEEN 0 AND 99999.99) = 0,
        'warning', max(amount_usd), 99999.99 FROM silver
    UNION ALL
    SELECT 'fraud_score_range', count(*) FILTER (fraud_score NOT BETWEEN 0 AND 1) = 0,
        'warning', max(fraud_score), 1 FROM silver
    UNION ALL
    SELECT 'freshness', count(*) > 0, if(count(*) > 0, 'warning', 'critical'),
        max(transaction_date) - min(transaction_date), if(count(*) > 0, 2, 0) FROM silver
)
SELECT 'silver_transactions_' || ending AS name, passed, severity,
    coalesce(actual, 0)::DOUBLE AS actual_value, threshold::DOUBLE AS threshold
FROM results
