SELECT * FROM (SELECT * REPLACE (trim(bin_prefix, ' ') AS bin_prefix) FROM card_bin_feed)
WHERE regexp_full_match(bin_prefix, '[0-9]{6,8}')
QUALIFY row_number() OVER (
    PARTITION BY bin_prefix ORDER BY issuer_name, card_brand, card_type, issuing_country) = 1
