-- uses: chargebacks_load
WITH judged AS (
    SELECT *, EXISTS (SELECT 1 FROM chargebacks_load c
                      WHERE c.transaction_id = f.transaction_id
                          AND chargeback_date - transaction_date BETWEEN 0 AND 45) AS disputed
    FROM fct_transactions f
)
SELECT transaction_date, count(*) AS total_transactions, count(*) FILTER (disputed) AS charged_back,
    charged_back / total_transactions AS chargeback_rate,
    coalesce(sum(amount_usd) FILTER (disputed) / nullif(sum(amount_usd), 0), 0) AS volume_rate,
    count(*) FILTER (is_fraudulent) / total_transactions AS proxy_rate,
    chargeback_rate < 0.008 AS meets_target
FROM judged
GROUP BY 1
