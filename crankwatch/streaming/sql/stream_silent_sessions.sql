-- uses: entries
SELECT
    sessionid, stored_ms AS heard_ms, stored_ms + 600000 AS alert_ms,
    (sum(count(*)) OVER w)::BIGINT AS messages
FROM messenger LEFT JOIN (
    SELECT msgid, whole FROM entries WHERE metric = 'g01opete' AND is_first AND whole != 0
) USING (msgid)
WHERE sessionid IS NOT NULL
GROUP BY sessionid, stored_ms
WINDOW w AS (PARTITION BY sessionid ORDER BY stored_ms)
QUALIFY sum(count(whole)) OVER w = 0
    AND coalesce(lead(stored_ms) OVER w, (SELECT max(stored_ms) FROM messenger))
        > stored_ms + 600000
