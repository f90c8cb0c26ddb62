-- uses: readings
SELECT
    (floor(r.time / 600000)::BIGINT - steps_back) * 600000 AS window_ms,
    coalesce(g.city, -1) AS city,
    metric, count(*) AS readings, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM readings) r
LEFT JOIN gensets g ON g.msgid = rpi
WHERE abs(stored_ms - r.time) <= 2000000 AND metric NOT IN ('g01opetb', 'g01opete')
GROUP BY 1, 2, 3
