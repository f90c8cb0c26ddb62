"""DuckDB SQL reference implementations of the corpus queries that can be expressed in SQL."""

BOILERPLATE_FREE_DOCUMENTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, line, line_no, trim(line, e' \t\r') AS bare
    FROM (
        SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, e'\n') AS parts FROM documents)
    )
),
totals AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
marked AS (
    SELECT
        lines.*,
        count(DISTINCT doc_id) OVER (PARTITION BY lines.source, bare) AS holders,
        bare != '' AND holders >= 5 AND holders / pages > 0.02 AS dropped
    FROM lines JOIN totals ON lines.source IS NOT DISTINCT FROM totals.source
),
rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, e'\n' ORDER BY line_no) FILTER (NOT dropped), '') AS kept,
        count(*) FILTER (dropped) AS lost
    FROM marked
    GROUP BY doc_id
)
SELECT
    doc_id, kept AS text, lang, source, coalesce(length(kept), n_chars) AS n_chars,
    coalesce(lost, 0) AS lines_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

CORE_PERSONAL_DATA_SQL = r"""
WITH patterns(rank, kind, pattern) AS (
    VALUES
        (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
        (2, 'ip', '[0-9]+(\.[0-9]+){3}'),
        (3, 'card', '[0-9]([ -]?[0-9])+'),
        (4, 'phone', '\+[0-9][ ().0-9-]+[0-9]')
),
matches AS (
    SELECT
        doc_id, rank, kind, unnest(found) AS match, generate_subscripts(found, 1) AS number,
        length(unnest(regexp_split_to_array(text, pattern)[:len(found)])) AS gap
    FROM (SELECT *, regexp_extract_all(text, pattern) AS found FROM documents, patterns)
),
placed AS (
    SELECT
        *,
        sum(gap + length(match)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop,
        stop - length(match) AS start,
        list_reverse(regexp_extract_all(match, '[0-9]'))::INT[] AS digits
    FROM matches
),
spans AS (
    SELECT * FROM placed
    WHERE CASE kind
        WHEN 'ip' THEN list_max(TRY_CAST(string_split(match, '.') AS DOUBLE[])) <= 255
        WHEN 'phone' THEN len(digits) BETWEEN 10 AND 15
        WHEN 'card' THEN len(digits) BETWEEN 14 AND 19 AND list_sum(
            list_transform(digits, lambda d, i: IF(i % 2 = 0, 2 * d % 10 + d // 5, d))
        ) % 10 = 0
        ELSE true
    END
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'email') AS n_email,
    count(*) FILTER (kind = 'ip') AS n_ip,
    count(*) FILTER (kind = 'card') AS n_card,
    count(*) FILTER (kind = 'phone') AS n_phone,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, rank), ''))
        AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""
