-- uses: entries
SELECT
    metric, count(*) AS entries, count(DISTINCT msgid) AS messages, count(DISTINCT rpi) AS devices,
    count(*) - count(value) AS bad_values, min(value) AS min_value, max(value) AS max_value,
    min(stored_ms) AS first_stored_ms
FROM entries
WHERE metric IS NOT NULL
GROUP BY metric
