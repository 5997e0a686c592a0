-- Without merchant_sk, whose new values are only promised to be unique and higher.
-- uses: current_merchants
WITH syncs AS (
    SELECT * FROM merchant_feed WHERE merchant_id <> ''
    QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY merchant_id, sync_date)
), changes AS (
    SELECT s.*, c.merchant_sk, c.onboarding_date, c.city,
        [s.merchant_name, s.category_code, s.category_name, s.risk_tier, s.country] AS sent
    FROM syncs s LEFT JOIN current_merchants c USING (merchant_id)
    WHERE c.merchant_sk IS NULL OR sync_date > effective_from
    QUALIFY sent IS DISTINCT FROM coalesce(
        lag(sent) OVER (PARTITION BY merchant_id ORDER BY sync_date),
        CASE WHEN c.merchant_sk IS NOT NULL
             THEN [c.merchant_name, c.category_code, c.category_name, c.risk_tier, c.country_code]
        END)
)
SELECT * EXCLUDE (merchant_sk, closed_on) REPLACE (
    CASE WHEN closed_on IS NULL THEN is_current ELSE false END AS is_current,
    coalesce(closed_on, effective_to) AS effective_to)
FROM dim_merchants
LEFT JOIN (SELECT merchant_sk, min(sync_date) AS closed_on FROM changes GROUP BY 1)
    USING (merchant_sk)
UNION ALL
SELECT merchant_id, merchant_name, category_code, category_name, risk_tier, onboarding_date,
    country, city, lead(sync_date) OVER history IS NULL, sync_date,
    lead(sync_date, 1, DATE '9999-12-31') OVER history
FROM changes
WINDOW history AS (PARTITION BY merchant_id ORDER BY sync_date)
