WITH cases AS (
    SELECT *, CASE WHEN lower(trim(status, ' ')) IN ('accepted', 'won', 'lost')
                   THEN lower(trim(status, ' ')) ELSE 'open' END AS fate
    FROM chargeback_feed
    QUALIFY row_number() OVER (
        PARTITION BY chargeback_id
        ORDER BY ingestion_ts DESC, resolution_date DESC, transaction_id, chargeback_date,
            reason_code, amount_usd, status) = 1
)
SELECT date_trunc('month', chargeback_date)::DATE AS month_start, reason_code, count(*) AS cases,
    count(*) FILTER (fate = 'open') AS open_cases,
    count(*) FILTER (fate = 'accepted') AS accepted_cases,
    count(*) FILTER (fate = 'won') AS won_cases,
    count(*) FILTER (fate = 'lost') AS lost_cases,
    won_cases / nullif(won_cases + lost_cases, 0) AS win_rate,
    coalesce(sum(amount_usd) FILTER (fate = 'open'), 0)::DECIMAL(22, 2) AS open_amount,
    coalesce(sum(amount_usd) FILTER (fate = 'won'), 0)::DECIMAL(22, 2) AS recovered_amount,
    coalesce(sum(amount_usd) FILTER (fate IN ('accepted', 'lost')), 0)::DECIMAL(22, 2)
        AS lost_amount,
    avg(resolution_date - chargeback_date) FILTER (fate <> 'open') AS avg_days_to_resolve
FROM cases
GROUP BY 1, 2
