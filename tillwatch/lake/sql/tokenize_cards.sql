-- Without the tokens, which depend on the secret.
SELECT transaction_id, received_ts, merchant_id, amount_usd,
    coalesce(regexp_full_match(digits, '[0-9]{13,19}'), false) AS card_ok,
    CASE WHEN card_ok THEN left(digits, 6) END AS bin_prefix
FROM (SELECT *, replace(replace(card_number, ' ', ''), '-', '') AS digits FROM gateway_payments)
