-- uses: card_bins_reload
SELECT bin_prefix IS NOT NULL AS bin_known, issuer_name, card_brand, card_type, issuing_country,
    count(*) AS total_transactions, sum(amount_usd)::DECIMAL(22, 2) AS total_volume,
    count(*) FILTER (is_fraudulent) / count(*) AS fraud_rate,
    count(*) FILTER (chargeback_flag) / count(*) AS chargeback_rate,
    count(*) FILTER (fraud_decision = 'approved') / count(*) AS approval_rate
FROM fct_transactions
LEFT JOIN card_bins_reload ON left(card_token, 11) = 'tok_' || bin_prefix || '_'
GROUP BY ALL
