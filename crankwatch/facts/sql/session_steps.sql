-- A session's points of each metric, with the next point if it is at most five minutes on.
-- uses: session_readings
SELECT *, CASE WHEN lead(time) OVER w - time <= 300000 THEN lead(time) OVER w END AS next_time,
    lead(value) OVER w AS next_value
FROM (SELECT sessionid, metric, time, avg(value) AS value FROM session_readings GROUP BY ALL)
WINDOW w AS (PARTITION BY sessionid, metric ORDER BY time)
