-- uses: session_steps
SELECT
    sessionid,
    coalesce(sum(next_time - time), 0)::BIGINT AS covered_ms,
    coalesce(sum((value + next_value) / 2 * (next_time - time) / 3600000), 0) AS energy,
    energy / (nullif(covered_ms, 0) / 3600000) AS mean_power,
    max(value) AS peak_power
FROM session_steps
WHERE metric = 'g01eles'
GROUP BY sessionid
