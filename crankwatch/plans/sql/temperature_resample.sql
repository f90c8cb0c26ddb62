-- uses: session_steps
SELECT sessionid, time AS grid_ms, value, false AS interpolated
FROM session_steps
WHERE metric = 'g01envtw' AND time % 60000 = 0
UNION ALL
SELECT
    sessionid, grid_ms, value + (next_value - value) * (grid_ms - time) / (next_time - time), true
FROM (
    SELECT *, unnest(range(time // 60000 * 60000, next_time, 60000)) AS grid_ms
    FROM session_steps WHERE metric = 'g01envtw'
)
WHERE grid_ms > time
