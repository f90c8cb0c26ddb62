-- uses: status_reports
SELECT DISTINCT rpi, status, t FROM status_reports
