-- uses: status_events
SELECT
    rpi, last(e.status ORDER BY t, e.status) AS status, max(t) AS last_ms,
    max(t) FILTER (changes) AS since_ms, count(*) AS events
FROM (
    SELECT *,
        status IS DISTINCT FROM lag(status) OVER (PARTITION BY rpi ORDER BY t, status) AS changes
    FROM status_events
) e
GROUP BY rpi
