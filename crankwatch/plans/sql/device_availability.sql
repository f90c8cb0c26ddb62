-- uses: status_events
SELECT
    rpi,
    coalesce(sum(held) FILTER (status = 'online'), 0)::BIGINT AS online_ms,
    coalesce(sum(held) FILTER (status = 'offline'), 0)::BIGINT AS offline_ms,
    least(greatest(min(t), 1587340800000), 1588550400000) - 1587340800000 AS unknown_ms,
    count(*) FILTER (
        status = 'offline' AND status_before = 'online' AND t >= 1587340800000 AND t < 1588550400000
    ) AS drops
FROM (
    SELECT *, lag(status) OVER w AS status_before,
        greatest(least(lead(t) OVER w, 1588550400000) - greatest(t, 1587340800000), 0) AS held
    FROM status_events
    WINDOW w AS (PARTITION BY rpi ORDER BY t, status)
)
GROUP BY rpi
