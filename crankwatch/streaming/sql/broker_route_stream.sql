-- uses: broker_route_messages
SELECT topic, seq, msg_key AS key, msg_value AS value
FROM broker_route_messages
WHERE outcome = 'routed'
