-- uses: checked_readings
SELECT
    coalesce(g.type, -1)::INT AS model, coalesce(year(epoch_ms(insatll)), -1)::INT AS install_year,
    metric, count(*) AS readings, count(side) AS faults,
    1000 * count(side) / count(*) AS faults_per_1000, count(DISTINCT rpi) AS devices,
    count(DISTINCT rpi) FILTER (side IS NOT NULL) AS faulty_devices
FROM checked_readings LEFT JOIN gensets g ON g.msgid = rpi
GROUP BY 1, 2, 3
