-- Four runs, twelve hours apart.
-- uses: all_time_pairs, wire_messages
WITH schedule AS (SELECT 1588723200000 - 43200000 * range AS run_ms FROM range(4)),
winners AS (
    SELECT run_ms, msgid AS id, max(seq) AS winner
    FROM schedule JOIN wire_messages ON stored_ms <= run_ms
    GROUP BY ALL
)
SELECT run_ms, id, max(duration) AS duration, sessionid, rpi, time
FROM schedule JOIN all_time_pairs ON time > run_ms - 43400000 LEFT JOIN winners USING (run_ms, id)
WHERE id IS NOT NULL AND end_ms != 0 AND seq IS NOT DISTINCT FROM winner
GROUP BY ALL
