-- uses: readings
WITH daily AS (
    SELECT epoch_ms(stored_ms)::DATE AS day, metric AS feature, try_cast(value AS FLOAT) AS x
    FROM readings
    WHERE metric IN ('g01eleia', 'g01eleib', 'g01eleic', 'g01elevab', 'g01elef', 'g01eles')
        AND isfinite(x)
),
baseline AS (
    SELECT feature, x FROM (UNPIVOT ml_readings ON COLUMNS('^g01') INTO NAME feature VALUE x)
    WHERE isfinite(x)
),
pooled AS (
    SELECT day, feature, x, x AS of_day, NULL AS of_baseline FROM daily
    UNION ALL
    SELECT day, feature, x, NULL, x
    FROM (SELECT DISTINCT day, feature FROM daily) JOIN baseline USING (feature)
)
SELECT
    day, feature, count(of_day) AS day_values, count(of_baseline) AS baseline_values,
    avg(of_day) AS day_mean, avg(of_baseline) AS baseline_mean, max(abs(gap)) AS distance
FROM (
    SELECT
        *,
        count(of_day) OVER up_to / count(of_day) OVER whole
            - count(of_baseline) OVER up_to / nullif(count(of_baseline) OVER whole, 0) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY day, feature), up_to AS (PARTITION BY day, feature ORDER BY x)
)
GROUP BY day, feature
