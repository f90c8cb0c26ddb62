-- uses: all_entries
SELECT DISTINCT
    e.msgid, rpi, e.time, metric, value, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side,
    userid AS user_id
FROM all_entries e JOIN fault_rules USING (metric) LEFT JOIN gensets g ON g.msgid = rpi
WHERE seq IS NOT NULL AND e.msgid IS NOT NULL AND is_first AND (value < lo OR value > hi)
