-- uses: readings
SELECT
    m.sessionid AS id, m.sessionid,
    (min(m.time) FILTER (metric = 'g01elef' AND value >= 1425)
        - min(value) FILTER (metric = 'g01opetb')) / 1000 AS durationstart,
    max(value) FILTER (metric = 'g01envtw') AS maxtem,
    min(value) FILTER (metric = 'g01envtw') AS mintem,
    avg(value) FILTER (metric = 'g01envtw') AS avrtem
FROM messenger m LEFT JOIN readings USING (msgid)
WHERE m.sessionid IS NOT NULL
GROUP BY m.sessionid
