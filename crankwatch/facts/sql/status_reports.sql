SELECT *
FROM (
    SELECT *, try_cast(regexp_extract(msgid, '(?s)^.+-([0-9]+)-[a-z]+$', 1) AS BIGINT) AS t
    FROM status_messages
)
WHERE rpi IS NOT NULL AND status IN ('online', 'offline') AND t IS NOT NULL
