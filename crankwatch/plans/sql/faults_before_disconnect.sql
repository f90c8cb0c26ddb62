-- uses: faults, disconnects
SELECT
    d.rpi, t AS offline_ms, count(metric) AS faults, count(DISTINCT metric) AS metrics,
    max(time) AS last_fault_ms, first(metric ORDER BY time DESC, metric) AS last_metric
FROM disconnects d LEFT JOIN faults f ON f.rpi = d.rpi AND time BETWEEN t - 600000 AND t
GROUP BY d.rpi, t
