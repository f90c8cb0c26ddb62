-- uses: all_entries
SELECT * FROM all_entries WHERE seq IS NULL
