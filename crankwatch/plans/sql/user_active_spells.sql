SELECT
    user_id, epoch_ms(time)::DATE AS day,
    count(*) AS sign_ins, count(*) - count(spell) AS unfinished,
    coalesce(sum(spell), 0)::BIGINT AS active_ms, coalesce(max(spell), 0) AS longest_ms
FROM (
    SELECT *, CASE WHEN NOT lead(type) OVER w THEN lead(time) OVER w - time END AS spell
    FROM (SELECT DISTINCT user_id, time, type FROM user_activity)
    WHERE user_id IS NOT NULL AND time IS NOT NULL AND type IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY time, type DESC)
)
WHERE type
GROUP BY 1, 2
