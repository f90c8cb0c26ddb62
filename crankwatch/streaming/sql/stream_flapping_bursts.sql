-- uses: status_reports
WITH counted AS (
    SELECT rpi, t, t - lag(t) OVER (PARTITION BY rpi ORDER BY t) AS pause
    FROM status_reports
    WHERE status = 'offline' AND abs(received_ms - t) <= 2000000
    GROUP BY rpi, t
)
SELECT rpi, min(t) AS first_ms, max(t) AS last_ms, count(*) AS disconnects
FROM (
    SELECT *, count(*) FILTER (pause > 300000) OVER (PARTITION BY rpi ORDER BY t) AS burst
    FROM counted
)
GROUP BY rpi, burst
HAVING count(*) >= 3
