-- uses: readings
SELECT
    rpi, metric, floor(time / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS readings,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
    last(value ORDER BY time, msgid) AS last_value
FROM readings
WHERE rpi IS NOT NULL AND time IS NOT NULL AND metric NOT IN ('g01opetb', 'g01opete')
GROUP BY 1, 2, 3
