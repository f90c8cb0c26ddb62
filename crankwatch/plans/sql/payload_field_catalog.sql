-- uses: decoded_records
SELECT
    topic, field,
    CASE json_type(doc, '$."' || field || '"')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM (SELECT *, unnest(json_keys(doc)) AS field FROM decoded_records)
GROUP BY 1, 2, 3
