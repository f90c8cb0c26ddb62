-- uses: runs, disconnects
SELECT id, r.rpi, end_ms, min(t) AS offline_ms, count(t) > 0 AS clean
FROM runs r LEFT JOIN disconnects d ON d.rpi = r.rpi AND t >= end_ms AND t - 5000 <= end_ms
GROUP BY id, r.rpi, end_ms
