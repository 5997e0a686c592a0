WITH RECURSIVE frauds AS (
    SELECT card_token, merchant_id, floor(epoch(transaction_ts) / 3600) AS clock_hour, amount_usd
    FROM fct_transactions WHERE is_fraudulent
), links AS (
    SELECT DISTINCT a.card_token, b.card_token AS other
    FROM frauds a JOIN frauds b USING (merchant_id, clock_hour)
    WHERE a.card_token <> b.card_token
), reached (card_token, origin) AS (
    SELECT card_token, card_token FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (card_token) WHERE origin < other
), members AS (
    SELECT card_token, min(origin) AS ring_id FROM reached GROUP BY 1
), rings AS (
    SELECT ring_id, count(DISTINCT card_token) AS ring_cards, count(*) AS ring_fraud_count,
        sum(amount_usd)::DECIMAL(22, 2) AS ring_fraud_volume
    FROM members JOIN frauds USING (card_token) GROUP BY 1
)
SELECT card_token, rings.* FROM members JOIN rings USING (ring_id)
