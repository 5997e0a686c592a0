-- uses: chargebacks_load
WITH buckets AS (
    SELECT floor(days_to_file / 5)::BIGINT * 5 AS bucket_start, count(*) AS chargeback_count,
        coalesce(sum(amount_usd), 0)::DECIMAL(22, 2) AS chargeback_amount
    FROM chargebacks_load GROUP BY 1
)
SELECT *, (SELECT avg((days_to_file < bucket_start + 5)::INT) FROM chargebacks_load)
    AS cumulative_share
FROM buckets
