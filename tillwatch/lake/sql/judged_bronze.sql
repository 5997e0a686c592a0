-- Each bronze row with its parsed time and, if it is invalid, the reason.
WITH parts AS (
    SELECT *, regexp_extract(
        transaction_ts,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'fraction', 'sign', 'hours', 'minutes']) AS part
    FROM bronze_transactions
), parsed AS (
    SELECT * EXCLUDE (part),
        CASE WHEN part.clock NOT LIKE '0000%' THEN timezone('UTC',
            try_cast(part.clock || left(part.fraction, 7) AS TIMESTAMP)
            - to_hours(coalesce(try_cast(part.sign || part.hours AS INT), 0))
            - to_minutes(coalesce(try_cast(part.sign || part.minutes AS INT), 0)))
        END AS instant
    FROM parts
)
SELECT *,
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
         WHEN transaction_ts IS NULL THEN 'missing_transaction_ts'
         WHEN merchant_id IS NULL THEN 'missing_merchant_id'
         WHEN card_token IS NULL THEN 'missing_card_token'
         WHEN amount_usd IS NULL OR NOT isfinite(amount_usd) THEN 'missing_amount_usd'
         WHEN instant IS NULL THEN 'bad_timestamp' END AS reason
FROM parsed
