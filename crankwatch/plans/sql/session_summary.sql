-- uses: entries
SELECT
    *,
    CASE
        WHEN end_ms IS NOT NULL THEN 'closed'
        WHEN last_time > 1588548400000 THEN 'running'
        ELSE 'abandoned'
    END AS state,
    (coalesce(end_ms, last_time)::HUGEINT - begin_ms) / 3600000 AS hours
FROM (
    SELECT
        m.sessionid, min(m.rpi) AS rpi, count(DISTINCT m.msgid) AS messages,
        min(m.time) AS first_time, max(m.time) AS last_time,
        count(*) FILTER (metric = 'g01opete' AND whole = 0) > 0 AS opened,
        min(whole) FILTER (metric = 'g01opetb') AS begin_ms,
        max(whole) FILTER (metric = 'g01opete' AND whole > 0) AS end_ms
    FROM messenger m LEFT JOIN (SELECT * FROM entries WHERE is_first) USING (msgid)
    WHERE m.sessionid IS NOT NULL
    GROUP BY m.sessionid
)
