-- uses: user_rollup_ranked, city_rollup, fleet_rollup, fault_detection_table
SELECT 'analyticuser' AS topic, id, time FROM user_rollup_ranked
UNION ALL SELECT 'analyticcity', id, time FROM city_rollup
UNION ALL SELECT 'analyticadmin', id, time FROM fleet_rollup
UNION ALL SELECT 'detectfalse', id, time FROM fault_detection_table
WHERE time <= 1588550400000
