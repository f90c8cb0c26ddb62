-- uses: user_totals
SELECT
    city || '-1588550400000' AS id, city::VARCHAR AS city_id, count(*) AS total_user,
    sum(seconds)::BIGINT AS total_time_active,
    first(user_id ORDER BY seconds DESC, user_id) AS top_user, 1588550400000 AS time
FROM user_totals JOIN user_profiles ON msgid = user_id
WHERE city IS NOT NULL
GROUP BY city
