SELECT record_id, row_number() OVER (ORDER BY record_id) AS sample_position, * EXCLUDE (record_id, received_at)
FROM raw_notifications
ORDER BY record_id
LIMIT 500000
