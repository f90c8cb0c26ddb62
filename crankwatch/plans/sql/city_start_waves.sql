-- uses: entries
WITH starts AS (
    SELECT DISTINCT city, rpi, whole AS t
    FROM entries JOIN gensets g ON g.msgid = rpi
    WHERE metric = 'g01opetb' AND is_first AND whole > 0 AND city IS NOT NULL
), openings AS (
    SELECT city, t AS first_ms FROM (SELECT DISTINCT city, t FROM starts)
    QUALIFY (t - lag(t) OVER (PARTITION BY city ORDER BY t) <= 120000) IS NOT TRUE
)
SELECT s.city, first_ms, max(t) AS last_ms, count(*) AS starts, count(DISTINCT rpi) AS devices
FROM starts s ASOF JOIN openings o ON s.city = o.city AND t >= first_ms
GROUP BY s.city, first_ms
HAVING count(DISTINCT rpi) >= 3
