-- uses: closed_pairs
SELECT id, max(duration) AS duration, sessionid, rpi, time, stored_ms FROM closed_pairs GROUP BY ALL
