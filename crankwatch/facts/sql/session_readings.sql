-- uses: readings
SELECT * FROM readings WHERE sessionid IS NOT NULL AND time IS NOT NULL
