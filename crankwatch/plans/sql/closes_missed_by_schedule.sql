-- uses: runs
SELECT
    id, sessionid, rpi, time, duration, first_run_ms, first_run_ms - time + 1 AS lookback_needed_ms
FROM (SELECT *, ceil(stored_ms / 1800000)::BIGINT * 1800000 AS first_run_ms FROM runs)
WHERE (time > first_run_ms - 2000000) IS NOT TRUE
