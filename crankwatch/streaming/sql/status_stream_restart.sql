-- uses: decoded_records
SELECT
    seq, CASE WHEN received_ms < 1588636800000 THEN 1 ELSE 2 END AS run_no, msgid AS msg_key,
    '{' || concat_ws(',',
        '"status":' || to_json(doc ->> '$.status'),
        '"rpi":' || to_json(doc ->> '$.rpi'),
        '"msgid":' || to_json(msgid),
        '"type":' || to_json(doc ->> '$.type'),
        '"time":' || CASE run_no WHEN 1 THEN 1588636800000 ELSE 1588723200000 END
    ) || '}' AS msg_value
FROM decoded_records
WHERE topic = 'status'
