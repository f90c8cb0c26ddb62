-- uses: status_events
SELECT rpi, t FROM status_events WHERE status = 'offline'
