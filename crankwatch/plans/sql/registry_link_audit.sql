SELECT DISTINCT 'unregistered_device' AS issue, rpi AS subject, NULL::VARCHAR AS other
FROM messenger WHERE rpi IS NOT NULL AND rpi NOT IN (SELECT msgid FROM gensets)
UNION ALL
SELECT 'no_owner', msgid, NULL FROM gensets WHERE userid IS NULL
UNION ALL
SELECT 'unknown_owner', msgid, userid
FROM gensets WHERE userid IS NOT NULL AND userid NOT IN (SELECT msgid FROM user_profiles)
UNION ALL
SELECT 'city_differs', g.msgid, userid
FROM gensets g JOIN user_profiles u ON u.msgid = userid WHERE g.city != u.city
UNION ALL
SELECT 'unknown_device', msgid, generator_id
FROM user_profiles
WHERE generator_id IS NOT NULL AND generator_id NOT IN (SELECT msgid FROM gensets)
UNION ALL
SELECT 'owner_differs', u.msgid, generator_id
FROM user_profiles u JOIN gensets g ON g.msgid = generator_id WHERE userid != u.msgid
