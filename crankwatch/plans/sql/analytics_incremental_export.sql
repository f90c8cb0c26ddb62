-- uses: faults
SELECT msgid || '-' || metric AS id, poll_ms, metric || ':' || side AS false_detail, time
FROM (
    SELECT *, CASE
        WHEN time <= 1587945600000 THEN 1587945600000
        WHEN time <= 1588204800000 THEN 1588204800000
        WHEN time <= 1588550400000 THEN 1588550400000
    END AS poll_ms
    FROM faults
)
WHERE stored_ms <= poll_ms
