-- uses: runs, latest_wire_runs
SELECT
    rpi, count(*) - count(seq) AS batch_runs, count(seq) AS speed_runs,
    coalesce(sum(duration) FILTER (seq IS NULL), 0) AS batch_hours,
    coalesce(sum(duration) FILTER (seq IS NOT NULL), 0) AS speed_hours,
    sum(duration) AS total_hours
FROM (
    SELECT * FROM runs
    UNION ALL
    SELECT * FROM latest_wire_runs WHERE id NOT IN (SELECT msgid FROM messenger)
)
WHERE rpi IS NOT NULL
GROUP BY rpi
