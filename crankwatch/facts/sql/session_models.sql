SELECT sessionid, coalesce(type, -1)::INT AS model, coalesce(size, -1)::INT AS rating
FROM (SELECT sessionid, min(rpi) AS rpi FROM messenger GROUP BY 1) LEFT JOIN gensets ON msgid = rpi
