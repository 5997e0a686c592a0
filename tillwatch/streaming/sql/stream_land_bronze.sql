-- uses: record_payloads
SELECT sequence_number, if(is_object, 'transactions', 'errors') AS lane,
    year(arrived)::INT AS arrival_year, month(arrived)::INT AS arrival_month,
    day(arrived)::INT AS arrival_day, if(is_object, hour(arrived)::INT, NULL) AS arrival_hour,
    if(is_object, body, payload_b64) AS payload
FROM (SELECT *, timezone('UTC', arrival_ts) AS arrived FROM record_payloads)
