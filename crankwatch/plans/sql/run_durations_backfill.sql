-- uses: message_durations
SELECT
    epoch_ms(time)::DATE AS day,
    count(*) AS runs,
    count(*) FILTER (duration IS NULL) AS unknown_runs,
    count(*) FILTER (duration < 0) AS negative_runs,
    coalesce(sum(duration) FILTER (duration >= 0), 0) AS hours
FROM message_durations
WHERE time IS NOT NULL
GROUP BY 1
