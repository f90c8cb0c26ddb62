-- uses: readings
SELECT readings.*, CASE WHEN value < lo THEN 'low' WHEN value > hi THEN 'high' END AS side
FROM readings JOIN fault_rules USING (metric)
