-- The data entries of stored messages (without a seq) and of broker messages (with one).
-- uses: wire_messages
SELECT
    *,
    pos = min(pos) OVER (PARTITION BY seq, msgid, metric) AS is_first,
    CASE WHEN regexp_full_match(v, ' *[+-]?[0-9]+ *') THEN try_cast(trim(v) AS BIGINT) END AS whole,
    CASE WHEN regexp_full_match(v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(trim(v) AS DOUBLE)) THEN try_cast(trim(v) AS DOUBLE) END AS value
FROM (
    SELECT * EXCLUDE (entry), entry['id'] AS metric, entry['v'] AS v
    FROM (
        SELECT * EXCLUDE (data), unnest(data) AS entry, generate_subscripts(data, 1) - 1 AS pos
        FROM (SELECT * FROM wire_messages UNION ALL BY NAME SELECT * FROM messenger)
    )
)
