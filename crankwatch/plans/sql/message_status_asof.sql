-- uses: status_events
SELECT msgid, m.rpi, time, status, t AS status_ms
FROM messenger m
ASOF LEFT JOIN (SELECT rpi, t, max(status) AS status FROM status_events GROUP BY ALL) e
    ON m.rpi = e.rpi AND time >= t
