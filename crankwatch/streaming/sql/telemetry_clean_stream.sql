-- uses: wire_messages
SELECT
    seq, msgid AS msg_key,
    '{' || concat_ws(',',
        '"rpi":' || to_json(rpi),
        '"time":' || time,
        '"type":' || to_json(type),
        '"msgid":' || to_json(msgid),
        '"sessionid":' || to_json(sessionid),
        '"data":' || to_json(data)
    ) || '}' AS msg_value
FROM wire_messages
