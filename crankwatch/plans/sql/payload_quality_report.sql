-- uses: decoded_records
SELECT
    topic, count(*) AS records,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (NOT is_blank AND doc IS NULL) AS malformed,
    count(doc) - count(msgid) AS unkeyed,
    count(msgid) AS keyed,
    count(DISTINCT msgid) AS distinct_keys,
    count(msgid) - count(DISTINCT msgid) AS repeats,
    count(DISTINCT msgid) FILTER (versions > 1) AS conflicting_keys
FROM (
    SELECT *, NOT regexp_matches(coalesce(payload, ''), '[^[:space:]]') AS is_blank,
        count(DISTINCT payload) OVER (PARTITION BY topic, msgid) AS versions
    FROM decoded_records
)
GROUP BY topic
