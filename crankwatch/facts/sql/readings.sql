-- uses: entries
SELECT * FROM entries WHERE is_first AND metric IS NOT NULL AND value IS NOT NULL
