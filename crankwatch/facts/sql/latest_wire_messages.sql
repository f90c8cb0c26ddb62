-- uses: wire_messages
SELECT *, count(*) OVER (PARTITION BY msgid) AS deliveries
FROM wire_messages
WHERE msgid IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY msgid)
