-- The part of each run that lies in each day of the period.
-- uses: runs
SELECT id, rpi, epoch_ms(midnight)::DATE AS day,
    greatest(begin_ms, midnight) AS from_ms, least(end_ms, midnight + 86400000) AS to_ms
FROM runs JOIN range(1587340800000, 1588550400000, 86400000) days(midnight)
    ON begin_ms < midnight + 86400000 AND end_ms > midnight
WHERE begin_ms < end_ms
