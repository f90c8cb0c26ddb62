-- uses: user_totals
SELECT
    'fleet-1588550400000' AS id, count(*) AS total_user, 1587340800000 AS start,
    1588550400000 AS stop, coalesce(sum(drops), 0)::BIGINT AS disconnect,
    first(user_id ORDER BY seconds DESC, user_id) AS top_user, 1588550400000 AS time
FROM user_totals
