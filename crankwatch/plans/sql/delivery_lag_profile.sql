SELECT
    day, messages, untimed, early, late,
    lags[(50 * n + 99) // 100] AS p50_ms, lags[(95 * n + 99) // 100] AS p95_ms,
    lags[(99 * n + 99) // 100] AS p99_ms, lags[n] AS max_ms
FROM (
    SELECT
        epoch_ms(stored_ms)::DATE AS day, count(*) AS messages, count(*) - count(time) AS untimed,
        count(*) FILTER (stored_ms < time) AS early,
        count(*) FILTER (stored_ms - time >= 2000000) AS late,
        count(time) AS n, list_sort(list(stored_ms - time) FILTER (time IS NOT NULL)) AS lags
    FROM messenger
    GROUP BY 1
)
