-- uses: readings
WITH imbalances AS (
    SELECT rpi, greatest(max(value) - avg(value), avg(value) - min(value)) / avg(value) AS imbalance
    FROM readings
    WHERE metric IN ('g01eleia', 'g01eleib', 'g01eleic') AND value > 0
    GROUP BY msgid, rpi
    HAVING count(*) = 3
)
SELECT
    city,
    row_number() OVER (PARTITION BY city ORDER BY round(avg(imbalance), 9) DESC, rpi)::INT AS place,
    rpi, count(*) AS samples, avg(imbalance) AS mean_imbalance, max(imbalance) AS max_imbalance
FROM imbalances JOIN gensets ON msgid = rpi
WHERE city IS NOT NULL
GROUP BY city, rpi
QUALIFY place <= 5
