-- uses: legacy_unpivot, readings
WITH successors(sensor, metric) AS (
    VALUES ('i_a', 'g01eleia'), ('i_b', 'g01eleib'), ('i_c', 'g01eleic'), ('u_ab', 'g01elevab'),
        ('veclovity', 'g01elef'), ('t_h2o', 'g01envtw'), ('c_o2', 'g01envo2'),
        ('c_h2s', 'g01envh2s')
)
SELECT
    rpi, epoch_ms(time)::DATE AS day, metric, count(*) FILTER (is_old) AS old_readings,
    count(*) FILTER (NOT is_old) AS new_readings, avg(value) AS mean_value
FROM (
    SELECT generator_id AS rpi, time, s.metric, value, true AS is_old
    FROM legacy_unpivot l JOIN successors s ON sensor = l.metric
    UNION ALL
    SELECT rpi, time, metric, value, false FROM readings JOIN successors USING (metric)
)
WHERE rpi IS NOT NULL AND time IS NOT NULL AND isfinite(value)
GROUP BY 1, 2, 3
