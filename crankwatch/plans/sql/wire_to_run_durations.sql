-- uses: all_time_pairs, latest_wire_messages
SELECT id, max(duration) AS duration, p.sessionid, p.rpi, p.time, p.seq IS NOT NULL AS from_topic
FROM all_time_pairs p LEFT JOIN latest_wire_messages w ON w.msgid = id
WHERE id IS NOT NULL AND end_ms != 0 AND p.seq IS NOT DISTINCT FROM w.seq
GROUP BY ALL
