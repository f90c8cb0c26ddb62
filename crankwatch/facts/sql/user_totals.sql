-- uses: runs, disconnects
SELECT userid AS user_id, (sum(ms) // 1000)::BIGINT AS seconds, sum(drops)::BIGINT AS drops
FROM (
    SELECT rpi, time AS t, end_ms - begin_ms AS ms, 0 AS drops FROM runs
    UNION ALL
    SELECT rpi, t, 0, 1 FROM disconnects
) JOIN gensets ON gensets.msgid = rpi
WHERE userid IS NOT NULL AND t >= 1587340800000 AND t < 1588550400000
GROUP BY userid
