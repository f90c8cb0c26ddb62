-- uses: latest_wire_messages
SELECT
    w.msgid,
    CASE
        WHEN m.msgid IS NULL THEN 'inserted'
        WHEN (w.sessionid, w.rpi, w.time, w.type)
                IS NOT DISTINCT FROM (m.sessionid, m.rpi, m.time, m.type)
            AND [list_sort(map_entries(e)) FOR e IN w.data]
                IS NOT DISTINCT FROM [list_sort(map_entries(e)) FOR e IN m.data]
            THEN 'unchanged'
        ELSE 'updated'
    END AS action,
    deliveries, seq AS last_seq, w.rpi, w.time, len(w.data)::INT AS entries
FROM latest_wire_messages w LEFT JOIN messenger m ON m.msgid = w.msgid
