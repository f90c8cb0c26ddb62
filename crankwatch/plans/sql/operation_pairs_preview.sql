-- uses: all_time_pairs
SELECT
    row_number() OVER (
        ORDER BY time DESC NULLS LAST, id, begin_ms NULLS LAST, end_ms NULLS LAST
    )::INT AS row_no,
    id, sessionid, rpi, begin_ms AS g01opetb, end_ms AS g01opete, time
FROM all_time_pairs
WHERE seq IS NULL
QUALIFY row_no <= 10000
