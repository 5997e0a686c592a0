-- uses: chargebacks_load
WITH grants AS (
    SELECT * FROM report_users
    WHERE user_role IN ('fraud_analyst', 'finance')
        OR (user_role = 'regional_manager' AND country_code IS NOT NULL)
), seen AS (
    SELECT user_email, transaction_id, bool_or(user_role <> 'finance') AS in_full
    FROM grants g
    JOIN fct_transactions f ON user_role <> 'regional_manager' OR g.country_code = f.country_code
    GROUP BY 1, 2
), recent AS (
    SELECT * FROM seen JOIN fct_transactions USING (transaction_id)
    WHERE in_full AND transaction_date >= DATE '2024-08-01' - 90
), payment_users AS (
    SELECT DISTINCT user_email FROM grants WHERE user_role <> 'finance'
), operations AS (
    SELECT user_email, count(transaction_id) AS total_transactions,
        coalesce(sum(amount_usd), 0)::DECIMAL(22, 2) AS total_volume,
        count(*) FILTER (fraud_score > 0.7) / greatest(total_transactions, 1) AS high_risk_rate,
        coalesce(sum(amount_usd) FILTER (chargeback_flag) / nullif(total_volume, 0), 0)
            AS chargeback_rate
    FROM payment_users
    LEFT JOIN (FROM recent JOIN dim_merchants USING (merchant_id) WHERE is_current)
        USING (user_email)
    GROUP BY 1
), days AS (
    SELECT user_email, count(*) AS payments, count(*) FILTER (is_fraudulent) AS frauds,
        count(*) FILTER (is_fraudulent AND fraud_decision IN ('held', 'declined')) AS stopped,
        avg(processing_latency_ms) AS latency
    FROM recent
    GROUP BY user_email, transaction_date
), executive AS (
    SELECT user_email, coalesce(sum(frauds) / sum(payments), 0) AS platform_fraud_rate,
        coalesce(sum(stopped) / nullif(sum(frauds), 0), 0) AS detection_rate,
        coalesce(sum(latency * payments) / sum(payments), 0) AS avg_latency_ms
    FROM payment_users LEFT JOIN days USING (user_email)
    GROUP BY 1
), disputes AS (
    SELECT user_email, count(*) AS cases, sum(c.amount_usd) AS amount, avg(days_to_file) AS delay
    FROM seen JOIN fct_transactions USING (transaction_id)
    JOIN chargebacks_load c USING (transaction_id)
    WHERE transaction_date >= DATE '2024-08-01' - 180
    GROUP BY user_email, transaction_date, country_code, reason_code
), finance AS (
    SELECT user_email, coalesce(sum(cases), 0)::BIGINT AS total_chargebacks,
        coalesce(sum(amount), 0)::DECIMAL(22, 2) AS chargeback_amount,
        coalesce(sum(delay * cases) / sum(cases), 0) AS avg_days_to_file
    FROM (SELECT DISTINCT user_email FROM grants) LEFT JOIN disputes USING (user_email)
    GROUP BY 1
)
SELECT * FROM (SELECT DISTINCT user_email FROM report_users WHERE user_email IS NOT NULL)
LEFT JOIN operations USING (user_email)
LEFT JOIN executive USING (user_email)
LEFT JOIN finance USING (user_email)
