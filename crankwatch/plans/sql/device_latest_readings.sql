-- uses: readings
SELECT rpi, metric, value, time, msgid, 1588550400000 - time AS age_ms
FROM readings
WHERE rpi IS NOT NULL AND time <= 1588550400000
QUALIFY row_number() OVER (PARTITION BY rpi, metric ORDER BY time DESC, msgid DESC) = 1
