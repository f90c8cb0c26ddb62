-- uses: decoded_records
SELECT
    seq, msgid, doc ->> '$.sessionid' AS sessionid, doc ->> '$.rpi' AS rpi, time,
    doc ->> '$.type' AS type,
    json_transform(doc -> '$.data', '["MAP(VARCHAR, VARCHAR)"]') AS data,
    received_ms AS stored_ms
FROM decoded_records
WHERE topic = 'messenger'
