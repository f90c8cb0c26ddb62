-- uses: city_dimension_load
SELECT m.msgid, rpi, userid AS user_id, u.name AS user_name, u.city AS city_id, c.name AS city_name
FROM messenger m
LEFT JOIN gensets g ON g.msgid = rpi
LEFT JOIN user_profiles u ON u.msgid = userid
LEFT JOIN city_dimension_load c ON c.id = u.city
