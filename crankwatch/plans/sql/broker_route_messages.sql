-- uses: decoded_records
SELECT
    seq, topic,
    CASE WHEN doc IS NULL THEN 'bad_json' WHEN msgid IS NULL THEN 'no_key' ELSE 'routed' END
        AS outcome,
    msgid AS msg_key, payload AS msg_value
FROM decoded_records
WHERE topic IN ('messenger', 'status')
