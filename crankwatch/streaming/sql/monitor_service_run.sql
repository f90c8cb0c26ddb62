-- uses: decoded_records, run_durations_batch
SELECT 'statusAnalytic' AS topic, coalesce(msgid, '') AS msg_key, count(*) AS records
FROM decoded_records r WHERE r.topic = 'status' GROUP BY 2
UNION ALL
SELECT 'analyticoperation', id, count(*) FROM run_durations_batch GROUP BY id
