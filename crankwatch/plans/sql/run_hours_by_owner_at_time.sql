-- uses: ownership_claims, runs
SELECT
    userid AS user_id, count(*) AS runs, count(DISTINCT rpi) AS devices,
    sum(end_ms - begin_ms) / 3600000 AS hours
FROM runs ASOF JOIN ownership_claims c ON rpi = device AND begin_ms >= c.time
GROUP BY userid
HAVING count(userid) > 0
