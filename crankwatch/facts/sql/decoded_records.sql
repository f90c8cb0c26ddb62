-- Every broker record, with its payload as a document if that is a JSON object.
SELECT
    *,
    doc ->> '$.msgid' AS msgid,
    CASE WHEN json_type(doc, '$.time') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.time' AS BIGINT) END AS time
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
        THEN try_cast(payload AS JSON) END AS doc
    FROM broker_records
)
