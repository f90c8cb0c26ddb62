-- uses: session_readings
SELECT
    first(msgid ORDER BY time, msgid) AS first_msgid, metric, sessionid,
    min(time) AS first_ms, max(time) AS last_ms, count(*) AS readings, value
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY sessionid, metric ORDER BY time, msgid)
        - row_number() OVER (PARTITION BY sessionid, metric, value ORDER BY time, msgid) AS spell
    FROM session_readings
    WHERE metric NOT IN ('g01envpo', 'g01opetb', 'g01opete')
)
GROUP BY sessionid, metric, value, spell
HAVING count(*) >= 5
