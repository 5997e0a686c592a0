-- Each merchant's current row; of several, the one with the highest key.
SELECT * FROM dim_merchants WHERE is_current
QUALIFY merchant_sk = max(merchant_sk) OVER (PARTITION BY merchant_id)
