-- uses: latest_wire_runs
SELECT
    userid AS user_id, epoch_ms(r.time)::DATE AS day, count(*) AS runs,
    sum(end_ms - begin_ms)::BIGINT AS active_ms
FROM latest_wire_runs r JOIN gensets ON msgid = rpi
WHERE userid IS NOT NULL AND r.time IS NOT NULL
GROUP BY 1, 2
