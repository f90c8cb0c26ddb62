-- uses: readings
WITH matches AS (
    SELECT e.msgid, p.msgid AS partner_msgid, p.time - e.time AS offset_ms
    FROM (SELECT * FROM messenger WHERE type = 'electrical') e
    LEFT JOIN (SELECT * FROM messenger WHERE type = 'environmental') p
        ON p.sessionid = e.sessionid AND p.time >= e.time - 4000 AND p.time <= e.time + 4000
    QUALIFY row_number() OVER (
        PARTITION BY e.msgid ORDER BY abs(p.time - e.time), p.time DESC, p.msgid
    ) = 1
)
SELECT m.*, power.value AS g01eles, water.value AS g01envtw, gas.value AS g01envh2s
FROM matches m
LEFT JOIN readings power ON power.msgid = m.msgid AND power.metric = 'g01eles'
LEFT JOIN readings water ON water.msgid = partner_msgid AND water.metric = 'g01envtw'
LEFT JOIN readings gas ON gas.msgid = partner_msgid AND gas.metric = 'g01envh2s'
