-- uses: entries
SELECT msgid, pos::INT AS pos, sessionid, rpi, time, type, metric, v, value FROM entries
