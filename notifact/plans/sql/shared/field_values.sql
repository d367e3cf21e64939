SELECT record_id, field_name, value,
    regexp_replace(value, '^[\p{Z}\t-\r\x1C-\x1F\x{85}]+|[\p{Z}\t-\r\x1C-\x1F\x{85}]+$', '', 'g') AS stripped
FROM (SELECT * EXCLUDE (received_at) FROM raw_notifications)
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (record_id))))
