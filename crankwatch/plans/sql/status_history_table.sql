SELECT
    s.msgid, rpi, userid, floor(received_ms / 1000)::BIGINT * 1000 AS time,
    (CASE s.status WHEN 'online' THEN 1 WHEN 'offline' THEN 0 END)::SMALLINT AS status,
    s.status AS messenger
FROM status_messages s LEFT JOIN gensets g ON g.msgid = rpi
WHERE s.msgid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.msgid ORDER BY received_ms DESC, s.status DESC NULLS LAST, rpi DESC NULLS LAST
) = 1
