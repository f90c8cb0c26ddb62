-- uses: readings
SELECT
    m.msgid AS id,
    max(value) FILTER (metric = 'g01eleia') AS g01eleia,
    max(value) FILTER (metric = 'g01eleib') AS g01eleib,
    max(value) FILTER (metric = 'g01eleic') AS g01eleic,
    max(value) FILTER (metric = 'g01elevab') AS g01elevab,
    max(value) FILTER (metric = 'g01eles') AS g01eles,
    max(value) FILTER (metric = 'g01elef') AS g01elef
FROM messenger m LEFT JOIN readings USING (msgid)
WHERE m.type = 'electrical'
GROUP BY m.msgid
UNION ALL
SELECT * FROM ml_readings WHERE id NOT IN (SELECT msgid FROM messenger WHERE type = 'electrical')
