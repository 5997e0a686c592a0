-- uses: merchant_as_of, card_bins_reload
WITH described AS (
    SELECT channel, category_name, risk_tier, card_type, is_fraudulent, fraud_decision,
        CASE WHEN amount_usd > 2000 THEN 2000 WHEN amount_usd > 500 THEN 500
             WHEN amount_usd > 200 THEN 200 ELSE 0 END AS amount_band,
        issuing_country <> country_code AS foreign_card
    FROM fct_transactions JOIN merchant_as_of USING (transaction_id)
    LEFT JOIN card_bins_reload ON left(card_token, 11) = 'tok_' || bin_prefix || '_'
    WHERE is_fraudulent IS NOT NULL
), counted AS (
    SELECT channel, category_name, risk_tier, amount_band, card_type, foreign_card,
        6 - bit_count(
            grouping(channel, category_name, risk_tier, amount_band, card_type, foreign_card)
        ) AS fixed,
        count(*) AS total_transactions, count(*) FILTER (is_fraudulent) AS fraud_count,
        count(*) FILTER (is_fraudulent AND fraud_decision = 'approved') AS missed_frauds
    FROM described
    GROUP BY CUBE (channel, category_name, risk_tier, amount_band, card_type, foreign_card)
), patterns AS (
    SELECT *, list_distinct(['1' || channel, '2' || category_name, '3' || risk_tier,
                             '4' || amount_band, '5' || card_type, '6' || foreign_card]) AS terms
    FROM counted
    WHERE len(terms) = fixed
)
SELECT p.* EXCLUDE (fixed, terms), p.fraud_count / p.total_transactions AS fraud_rate,
    fraud_rate / (whole.fraud_count / whole.total_transactions) AS lift
FROM patterns p JOIN patterns whole ON whole.fixed = 0
WHERE p.fixed > 0 AND p.fraud_count >= 10
    AND p.fraud_count * whole.total_transactions >= 2 * whole.fraud_count * p.total_transactions
    AND NOT EXISTS (
        FROM patterns wider
        WHERE wider.fixed = p.fixed - 1 AND list_has_all(p.terms, wider.terms)
            AND wider.fraud_count * p.total_transactions >= p.fraud_count * wider.total_transactions
    )
