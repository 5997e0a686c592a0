-- uses: score_transactions
SELECT channel, fraud_decision AS stored_decision, decision AS rule_decision,
    count(*) AS total_transactions, sum(amount_usd)::DECIMAL(22, 2) AS total_volume,
    count(*) FILTER (is_fraudulent) AS fraud_count,
    count(*) FILTER (NOT is_fraudulent) AS legitimate_count,
    coalesce(sum(amount_usd) FILTER (is_fraudulent), 0)::DECIMAL(22, 2) AS fraud_volume,
    avg(rule_score) AS avg_rule_score, avg(fraud_score) AS avg_stored_score
FROM fct_transactions JOIN score_transactions USING (transaction_id)
GROUP BY ALL
