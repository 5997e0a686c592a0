-- uses: current_merchants
SELECT transaction_id, transaction_date, f.merchant_id, v.merchant_sk, v.merchant_name,
    v.category_name, v.risk_tier, c.risk_tier AS current_risk_tier
FROM fct_transactions f
LEFT JOIN dim_merchants v ON v.merchant_id = f.merchant_id AND v.effective_from <= transaction_date
    AND transaction_date < coalesce(v.effective_to, DATE 'infinity')
LEFT JOIN current_merchants c ON c.merchant_id = f.merchant_id
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY v.effective_from DESC, v.merchant_sk DESC) = 1
