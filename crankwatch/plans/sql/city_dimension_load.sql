SELECT
    row_number() OVER (ORDER BY line_no) - 1 AS id,
    doc ->> '$.properties.id' AS amcahrtid,
    doc ->> '$.properties.name' AS name,
    doc ->> '$.properties.NAME_ENG' AS name_eng,
    doc ->> '$.properties.TYPE' AS type,
    doc ->> '$.properties.TYPE_ENG' AS type_eng
FROM (SELECT *, try_cast(line AS JSON) AS doc FROM map_lines WHERE regexp_matches(line, '\S'))
