-- uses: mv_chargeback_trends
SELECT if(grouping(country_code) = 1, 'all', 'country') AS grain, country_code,
    coalesce(sum(chargeback_count), 0)::BIGINT AS total_chargebacks,
    coalesce(sum(chargeback_amount), 0)::DECIMAL(22, 2) AS chargeback_amount,
    coalesce(sum(avg_days_to_file * chargeback_count) / sum(chargeback_count), 0)
        AS avg_days_to_file
FROM mv_chargeback_trends
GROUP BY ROLLUP (country_code)
