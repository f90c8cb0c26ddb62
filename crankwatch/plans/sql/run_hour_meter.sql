-- uses: runs
SELECT
    id, rpi, row_number() OVER w AS run_no, sum(end_ms - begin_ms) OVER w / 3600000 AS meter_hours,
    CASE WHEN row_number() OVER w > 1 THEN greatest(
        begin_ms - max(end_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0
    ) END AS rest_ms
FROM runs
WHERE rpi IS NOT NULL
WINDOW w AS (PARTITION BY rpi ORDER BY begin_ms, end_ms, id)
