-- uses: session_readings
SELECT
    msgid, metric, sessionid, time, value, avg(value) OVER baseline AS baseline_mean,
    (value - avg(value) OVER baseline) / stddev_samp(value) OVER baseline AS score
FROM session_readings
WHERE metric IN ('g01eleia', 'g01eleib', 'g01eleic', 'g01elevab', 'g01eles', 'g01envh2s')
WINDOW baseline AS (
    PARTITION BY sessionid, metric ORDER BY time, msgid ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER baseline = 10
    AND min(value) OVER baseline < max(value) OVER baseline
    AND abs(score) > 4
