-- uses: decoded_records
SELECT * EXCLUDE (seq)
FROM (
    SELECT *, NULL::BIGINT AS seq FROM user_profiles
    UNION ALL
    SELECT
        msgid, doc ->> '$.generator_id', doc ->> '$.name',
        CASE WHEN json_type(doc, '$.city') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.city' AS BIGINT) END,
        doc ->> '$.adress', doc ->> '$.company', doc ->> '$.phone', doc ->> '$.mail',
        CASE WHEN json_type(doc, '$.sex') = 'BOOLEAN' THEN (doc ->> '$.sex') = 'true' END,
        CASE WHEN json_type(doc, '$.type') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.type' AS SMALLINT) END,
        time, seq
    FROM decoded_records
    WHERE topic = 'user' AND msgid IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY msgid ORDER BY seq DESC NULLS LAST) = 1
