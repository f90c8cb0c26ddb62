-- uses: daily_run_pieces
WITH pieces AS (
    SELECT city, day, from_ms, to_ms, coalesce(size, 0) AS size
    FROM daily_run_pieces JOIN gensets ON msgid = rpi
)
SELECT city, day, count(*) AS peak_runs, t AS peak_ms, sum(size)::BIGINT AS peak_size
FROM (SELECT DISTINCT city, day, from_ms AS t FROM pieces) JOIN pieces USING (city, day)
WHERE from_ms <= t AND t < to_ms
GROUP BY city, day, t
QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY count(*) DESC, t) = 1
