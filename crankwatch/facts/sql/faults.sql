-- uses: checked_readings
SELECT * FROM checked_readings WHERE side IS NOT NULL
