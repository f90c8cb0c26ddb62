-- uses: runs
SELECT
    coalesce(c, 'all') AS city, coalesce(m, 'all') AS model, coalesce(k, 'all') AS day_kind,
    count(*) AS runs, count(DISTINCT rpi) AS devices, sum(duration) AS hours
FROM (
    SELECT
        rpi, duration,
        coalesce(city::VARCHAR, 'unknown') AS c, coalesce(type::VARCHAR, 'unknown') AS m,
        CASE
            WHEN epoch_ms(r.time)::DATE IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN isodow(epoch_ms(r.time)) >= 6 THEN 'weekend'
            ELSE 'workday'
        END AS k
    FROM runs r LEFT JOIN gensets ON msgid = rpi
    WHERE r.time >= 1587340800000 AND r.time < 1588550400000
)
GROUP BY CUBE (c, m, k)
HAVING count(*) > 0
