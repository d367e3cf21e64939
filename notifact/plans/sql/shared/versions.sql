-- Originals and distinct updates. `version_id` numbers the versions of each record.
SELECT
    *,
    row_number() OVER (PARTITION BY record_id ORDER BY update_id IS NOT NULL, received_at, update_id) AS version_id,
    version_id = count(*) OVER (PARTITION BY record_id) AS is_latest,
    bool_or(update_id IS NULL) OVER (PARTITION BY record_id) AS has_original
FROM (SELECT * FROM raw_notifications UNION ALL BY NAME SELECT DISTINCT * FROM notification_updates)
