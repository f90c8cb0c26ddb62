-- uses: faults
SELECT
    f.msgid || '-' || metric AS id, userid AS user_id, rpi AS generator_id,
    metric || ':' || side AS false_detail, f.time
FROM faults f LEFT JOIN gensets g ON g.msgid = rpi
