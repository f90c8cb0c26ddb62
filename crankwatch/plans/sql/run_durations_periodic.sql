-- uses: message_durations
SELECT id, duration, sessionid, rpi, time, max(run_ms) AS last_run_ms
FROM message_durations
JOIN generate_series(1588550400000 - 5 * 1800000, 1588550400000, 1800000) schedule(run_ms)
    ON stored_ms <= run_ms AND time > run_ms - 2000000
GROUP BY ALL
