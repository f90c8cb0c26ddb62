-- uses: readings
SELECT
    rpi, metric, count(*) AS readings, regr_slope(value, days) AS slope_per_day,
    regr_intercept(value, days) + regr_slope(value, days) * max(days) AS level
FROM (SELECT *, (time - 1587340800000) / 86400000 AS days FROM readings)
WHERE metric IN ('g01elevab', 'g01envo2', 'g01envh2s') AND rpi IS NOT NULL
    AND time >= 1587340800000 AND time < 1588550400000
GROUP BY rpi, metric
HAVING count(*) >= 10 AND max(time) - min(time) >= 86400000
