-- uses: decoded_records
SELECT seq, payload AS document FROM decoded_records WHERE topic = 'mongodb' AND doc IS NOT NULL
