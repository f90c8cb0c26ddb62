SELECT
    sessionid, lag(time) OVER w AS from_ms, time AS to_ms, time - lag(time) OVER w AS gap_ms,
    min(rpi) OVER (PARTITION BY sessionid) AS rpi
FROM messenger
WHERE sessionid IS NOT NULL AND time IS NOT NULL
WINDOW w AS (PARTITION BY sessionid ORDER BY time)
QUALIFY gap_ms > 300000
