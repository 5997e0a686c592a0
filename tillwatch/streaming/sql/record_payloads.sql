-- Each record with its decoded text, if any, and whether that is a JSON object.
-- DuckDB's JSON reader also takes NaN and trailing commas, which the jobs reject.
WITH texts AS (
    SELECT *, CASE WHEN regexp_full_match(payload_b64, '[A-Za-z0-9+/]*={0,2}')
                   THEN try(decode(from_base64(payload_b64))) END AS body
    FROM stream_records
)
SELECT *, coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_object FROM texts
