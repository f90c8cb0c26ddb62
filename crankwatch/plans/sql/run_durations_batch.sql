-- uses: closed_pairs
SELECT duration, id, sessionid, rpi, time FROM closed_pairs WHERE time > 1588550400000 - 2000000
