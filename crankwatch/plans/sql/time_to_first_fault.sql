-- uses: faults
WITH sessions AS (
    SELECT
        (coalesce(min(f.time), max(m.time)) - min(m.time)) // 60000 AS minute,
        count(f.time) > 0 AS has_fault
    FROM messenger m LEFT JOIN faults f USING (msgid)
    WHERE m.sessionid IS NOT NULL AND m.time >= 1587340800000 AND m.time < 1588550400000
    GROUP BY m.sessionid
), per_minute AS (
    SELECT
        minute, (sum(count(*)) OVER (ORDER BY minute DESC))::BIGINT AS at_risk,
        count(*) FILTER (has_fault) AS failed, count(*) FILTER (NOT has_fault) AS censored
    FROM sessions
    GROUP BY minute
)
SELECT *, product(1 - failed / at_risk) OVER (ORDER BY minute) AS survival FROM per_minute
