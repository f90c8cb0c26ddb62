SELECT * REPLACE (to_json(data)::VARCHAR AS data) FROM messenger
