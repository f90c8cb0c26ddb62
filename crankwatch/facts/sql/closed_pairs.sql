-- uses: all_time_pairs
SELECT * FROM all_time_pairs WHERE seq IS NULL AND end_ms != 0
