SELECT date_key, year(date_key)::SMALLINT AS year, quarter(date_key)::SMALLINT AS quarter,
    month(date_key)::SMALLINT AS month, monthname(date_key) AS month_name,
    weekofyear(date_key)::SMALLINT AS week_of_year, dayofweek(date_key)::SMALLINT AS day_of_week,
    dayname(date_key) AS day_name, isodow(date_key) >= 6 AS is_weekend, false AS is_holiday,
    (SELECT count(*) FROM fct_transactions WHERE transaction_date = date_key) AS fact_rows
FROM (SELECT DATE '2020-01-01' + n::INT AS date_key FROM range(4018) days (n))
