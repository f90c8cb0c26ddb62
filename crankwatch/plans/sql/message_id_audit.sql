WITH pieces AS (
    SELECT *, regexp_extract(msgid, '(?s)^(.+)-([0-9]+)-([a-z]+)$', ['device', 'ms', 'kind']) AS p
    FROM messenger
)
SELECT
    msgid,
    CASE WHEN id_time IS NOT NULL THEN p.device END AS device,
    id_time,
    CASE WHEN id_time IS NOT NULL THEN p.kind END AS kind,
    CASE
        WHEN id_time IS NULL THEN 'malformed'
        WHEN p.device IS DISTINCT FROM rpi THEN 'device_differs'
        WHEN id_time IS DISTINCT FROM time THEN 'time_differs'
        WHEN p.kind IS DISTINCT FROM type THEN 'kind_differs'
        ELSE 'ok'
    END AS verdict
FROM (SELECT *, try_cast(p.ms AS BIGINT) AS id_time FROM pieces)
