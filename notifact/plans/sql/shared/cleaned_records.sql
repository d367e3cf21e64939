WITH incoming AS (SELECT * FROM raw_notifications)
SELECT * FROM $cleaned_incoming
