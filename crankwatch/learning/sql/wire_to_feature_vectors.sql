-- uses: all_entries, latest_wire_messages
WITH merged AS (
    SELECT msgid, seq, type FROM latest_wire_messages
    UNION ALL
    SELECT msgid, NULL, type FROM messenger ANTI JOIN latest_wire_messages USING (msgid)
),
wide AS (
    SELECT
        m.msgid AS id, IF(m.seq IS NULL, 'messenger', 'broker_records') AS source,
        max(value) FILTER (metric = 'g01eleia') AS x0,
        max(value) FILTER (metric = 'g01eleib') AS x1,
        max(value) FILTER (metric = 'g01eleic') AS x2,
        max(value) FILTER (metric = 'g01elevab') AS x3,
        max(value) FILTER (metric = 'g01elef') AS x4,
        max(value) FILTER (metric = 'g01eles') AS x5
    FROM merged m
    LEFT JOIN (FROM all_entries WHERE is_first) e
        ON e.msgid = m.msgid AND e.seq IS NOT DISTINCT FROM m.seq
    WHERE m.type = 'electrical'
    GROUP BY ALL
)
SELECT * FROM (
    FROM wide
    UNION ALL
    SELECT id, 'ml_readings', g01eleia, g01eleib, g01eleic, g01elevab, g01elef, g01eles
    FROM ml_readings ANTI JOIN wide USING (id)
)
WHERE NOT isnan(COLUMNS('^x'))
