-- uses: decoded_records
SELECT msgid AS device, userid, time
FROM (
    SELECT msgid, doc ->> '$.userid' AS userid, time, seq
    FROM decoded_records WHERE topic = 'generator'
    UNION ALL
    SELECT msgid, userid, time, NULL FROM gensets
)
WHERE msgid IS NOT NULL AND time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msgid, time ORDER BY seq DESC NULLS LAST) = 1
