-- uses: user_totals
SELECT
    user_id || '-1588550400000' AS id, user_id, rank() OVER (ORDER BY seconds DESC) AS rank,
    seconds AS total_time_active, drops AS disconnects_count, 1588550400000 AS time
FROM user_totals
