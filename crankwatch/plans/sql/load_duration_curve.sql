-- uses: session_models, session_steps
SELECT
    *,
    sum(hours) OVER (PARTITION BY model, rating ORDER BY power DESC) AS hours_at_or_above,
    hours_at_or_above / sum(hours) OVER (PARTITION BY model, rating) AS share_at_or_above
FROM (
    SELECT model, rating, floor(value) AS power, sum(next_time - time) / 3600000 AS hours
    FROM session_steps JOIN session_models USING (sessionid)
    WHERE metric = 'g01eles' AND next_time IS NOT NULL
    GROUP BY 1, 2, 3
)
