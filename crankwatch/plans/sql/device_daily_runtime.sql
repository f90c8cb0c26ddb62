-- uses: daily_run_pieces
SELECT
    rpi, day, sum(added)::BIGINT AS running_ms, sum(added) / 86400000 AS utilisation,
    count(*) AS runs
FROM (
    SELECT *, greatest(to_ms - greatest(from_ms, max(to_ms) OVER earlier), 0) AS added
    FROM daily_run_pieces
    WHERE rpi IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY rpi, day ORDER BY from_ms, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY rpi, day
