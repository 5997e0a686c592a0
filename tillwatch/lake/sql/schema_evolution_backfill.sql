-- uses: bronze_json_conform, record_payloads, payload_members
WITH objects AS (
    SELECT sequence_number, if(m.type = 'OBJECT', m.value, '{}') AS step_up
    FROM (SELECT sequence_number, if(is_object, body, '{}') AS body FROM record_payloads),
        json_each(body) m
    WHERE m.key = 'step_up'
    QUALIFY row_number() OVER (PARTITION BY sequence_number ORDER BY m.id DESC) = 1
), nested AS (
    SELECT sequence_number, m.key AS name, m.type AS kind, m.value ->> '$' AS content
    FROM objects, json_each(step_up) m
    QUALIFY row_number() OVER (PARTITION BY sequence_number, m.key ORDER BY m.id DESC) = 1
), step_ups AS (
    SELECT sequence_number,
        max(content) FILTER (name = 'channel' AND kind = 'VARCHAR') AS step_up_channel,
        max(content = 'true') FILTER (name = 'passed' AND kind = 'BOOLEAN') AS step_up_passed
    FROM nested
    GROUP BY 1
), devices AS (
    SELECT sequence_number, as_string AS device_id
    FROM payload_members
    WHERE field_name = 'device_id'
)
SELECT sequence_number, timezone('UTC', arrival_ts)::DATE AS arrival_date, transaction_id, channel,
    amount_usd, device_id, step_up_channel, step_up_passed,
    bool_or(coalesce(device_id, step_up_channel, step_up_passed::VARCHAR) IS NOT NULL)
        OVER (PARTITION BY arrival_date) AS backfilled
FROM bronze_json_conform JOIN stream_records USING (sequence_number)
LEFT JOIN devices USING (sequence_number)
LEFT JOIN step_ups USING (sequence_number)
WHERE NOT corrupt
