WITH RECURSIVE links AS (
    SELECT 'device:' || msgid AS a, 'user:' || userid AS b FROM gensets
    UNION
    SELECT 'user:' || msgid, 'device:' || generator_id FROM user_profiles
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(node, member) AS (
    SELECT a, a FROM edges WHERE a IS NOT NULL
    UNION
    SELECT node, b FROM reach JOIN edges ON a = member WHERE b IS NOT NULL
)
SELECT
    split_part(node, ':', 1) AS kind, substr(node, strpos(node, ':') + 1) AS id,
    min(member) AS group_id, count(*) FILTER (member LIKE 'user:%') AS users,
    count(*) FILTER (member LIKE 'device:%') AS devices
FROM reach
GROUP BY node
