-- uses: message_durations
SELECT id, duration, sessionid, rpi, time FROM message_durations
