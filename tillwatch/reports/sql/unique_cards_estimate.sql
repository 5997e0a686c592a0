-- With the true number of cards in place of the estimate.
SELECT ['merchant_month', 'merchant', 'month', 'all'][1 + grouping(merchant_id, month_start)]
        AS grain,
    merchant_id, month_start, count(*) AS total_transactions,
    count(DISTINCT card_token) AS unique_cards
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM fct_transactions)
GROUP BY CUBE (merchant_id, month_start)
HAVING count(*) > 0
