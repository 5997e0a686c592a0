WITH traced AS (
    SELECT d.*, f.transaction_id IS NOT NULL AS loaded, fraud_decision, f.fraud_score AS stored,
        d.transaction_id IN (SELECT transaction_id FROM bronze_transactions) AS landed
    FROM fraud_decisions d LEFT JOIN fct_transactions f ON f.transaction_id = d.transaction_id
)
SELECT timezone('UTC', scored_at)::DATE AS scored_date, count(*) AS decisions,
    count(*) FILTER (loaded) AS in_warehouse, count(*) FILTER (landed AND NOT loaded) AS lake_only,
    decisions - in_warehouse - lake_only AS missing,
    count(*) FILTER (loaded AND decision IS DISTINCT FROM fraud_decision) AS decision_mismatches,
    count(*) FILTER (loaded AND fraud_score IS DISTINCT FROM stored) AS score_mismatches
FROM traced
GROUP BY 1
