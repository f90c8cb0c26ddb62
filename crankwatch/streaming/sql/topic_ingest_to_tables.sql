-- uses: decoded_records
SELECT *
FROM (
    SELECT
        CASE topic WHEN 'user' THEN 'user_profiles' WHEN 'generator' THEN 'gensets' ELSE topic END
            AS table_name,
        msgid, time, seq AS source_seq
    FROM decoded_records
    WHERE topic IN ('messenger', 'user', 'generator') AND msgid IS NOT NULL
    UNION ALL SELECT 'messenger', msgid, time, NULL FROM messenger
    UNION ALL SELECT 'user_profiles', msgid, time, NULL FROM user_profiles
    UNION ALL SELECT 'gensets', msgid, time, NULL FROM gensets
)
QUALIFY row_number() OVER (PARTITION BY table_name, msgid ORDER BY source_seq DESC NULLS LAST) = 1
