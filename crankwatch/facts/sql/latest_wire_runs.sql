-- uses: all_time_pairs, latest_wire_messages
SELECT * FROM all_time_pairs WHERE is_run AND seq IN (SELECT seq FROM latest_wire_messages)
