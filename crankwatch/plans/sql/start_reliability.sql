-- uses: session_models, session_features_table, readings
SELECT
    model, count(*) AS attempts,
    count(*) FILTER (durationstart BETWEEN 0 AND 30) AS on_time,
    count(*) FILTER (durationstart > 30) AS late,
    count(*) FILTER (top_speed < 1425) AS failed,
    attempts - on_time - late - failed AS untimed,
    on_time / nullif(on_time + late + failed, 0) AS on_time_share
FROM (SELECT sessionid, max(value) AS top_speed FROM readings WHERE metric = 'g01elef' GROUP BY 1)
JOIN session_features_table USING (sessionid)
JOIN session_models USING (sessionid)
GROUP BY model
