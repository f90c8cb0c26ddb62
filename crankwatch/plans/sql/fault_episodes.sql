-- uses: checked_readings
SELECT
    first(msgid ORDER BY time, msgid) AS first_msgid, metric, sessionid, side,
    min(time) AS first_ms, max(time) AS last_ms, count(*) AS readings,
    CASE side WHEN 'low' THEN min(value) ELSE max(value) END AS worst,
    last(next_ms ORDER BY time, msgid) AS ended_ms
FROM (
    SELECT *, lead(time) OVER series AS next_ms,
        row_number() OVER series - row_number() OVER same_side AS episode
    FROM checked_readings
    WHERE sessionid IS NOT NULL AND time IS NOT NULL
    WINDOW series AS (PARTITION BY sessionid, metric ORDER BY time, msgid),
        same_side AS (PARTITION BY sessionid, metric, side ORDER BY time, msgid)
)
WHERE side IS NOT NULL
GROUP BY sessionid, metric, side, episode
