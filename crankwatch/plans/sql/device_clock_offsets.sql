SELECT
    *,
    CASE
        WHEN offset_ms > 60000 THEN 'ahead'
        WHEN greatest_lead_ms < -60000 THEN 'behind'
        WHEN offset_ms < -60000 THEN 'unknown'
        ELSE 'ok'
    END AS verdict
FROM (
    SELECT
        rpi, epoch_ms(stored_ms)::DATE AS day,
        list_sort(list(time - stored_ms))[(3 * count(*) + 3) // 4] AS offset_ms,
        max(time - stored_ms) AS greatest_lead_ms, count(*) AS messages
    FROM messenger
    WHERE rpi IS NOT NULL AND time IS NOT NULL
    GROUP BY 1, 2
)
