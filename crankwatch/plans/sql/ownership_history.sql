-- uses: ownership_claims
SELECT
    device, row_number() OVER w::INT AS version, userid, time AS valid_from,
    lead(time) OVER w AS valid_to
FROM (
    SELECT * FROM ownership_claims
    WINDOW claims AS (PARTITION BY device ORDER BY time)
    QUALIFY row_number() OVER claims = 1 OR userid IS DISTINCT FROM lag(userid) OVER claims
)
WINDOW w AS (PARTITION BY device ORDER BY time)
