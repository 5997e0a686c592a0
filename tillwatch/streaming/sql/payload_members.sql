-- Each top-level key of each JSON object, with its value read in every way that applies.
-- uses: record_payloads
WITH members AS (
    SELECT sequence_number, m.key AS field_name, m.type AS kind, m.value ->> '$' AS content
    FROM (SELECT sequence_number, if(is_object, body, '{}') AS body FROM record_payloads),
        json_each(body) m
    QUALIFY row_number() OVER (PARTITION BY sequence_number, m.key ORDER BY m.id DESC) = 1
)
SELECT sequence_number, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    CASE WHEN kind = 'VARCHAR' THEN content END AS as_string,
    CASE WHEN kind = 'BOOLEAN' THEN content = 'true' END AS as_boolean,
    CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(content AS INT) END AS as_int,
    CASE WHEN (json_type = 'number' OR regexp_full_match(as_string, '-?[0-9]+(\.[0-9]+)?'))
              AND isfinite(try_cast(content AS DOUBLE))
         THEN try_cast(content AS DOUBLE) END AS as_number
FROM members
