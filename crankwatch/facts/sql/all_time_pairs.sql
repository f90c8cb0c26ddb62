-- uses: all_entries
SELECT
    b.seq, b.msgid AS id, b.sessionid, b.rpi, b.time, b.stored_ms,
    b.whole AS begin_ms, e.whole AS end_ms, (e.whole::HUGEINT - b.whole) / 3600000 AS duration,
    b.is_first AND e.is_first AND b.whole > 0 AND b.whole <= e.whole AS is_run
FROM all_entries b
JOIN all_entries e ON e.msgid = b.msgid AND e.seq IS NOT DISTINCT FROM b.seq
WHERE b.metric = 'g01opetb' AND e.metric = 'g01opete'
