WITH versions AS (
    SELECT *, effective_from - (
        SELECT max(coalesce(e.effective_to, DATE '9999-12-31')) FROM dim_merchants e
        WHERE e.merchant_id = v.merchant_id
            AND (e.effective_from, e.merchant_sk) < (v.effective_from, v.merchant_sk)
    ) AS pause
    FROM dim_merchants v
)
SELECT merchant_id, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
    count(*) FILTER (pause < 0) AS overlapping_versions,
    coalesce(sum(pause) FILTER (pause > 0), 0)::BIGINT AS uncovered_days,
    (SELECT count(*) FROM fct_transactions f WHERE f.merchant_id = v.merchant_id)
        AS total_transactions
FROM versions v
GROUP BY merchant_id
HAVING current_versions <> 1 OR overlapping_versions > 0 OR uncovered_days > 0
