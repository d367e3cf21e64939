SELECT table_name, key_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'dim_date', 'primary', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_date', 'natural', cal_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_location', 'primary', location_key::VARCHAR FROM dim_location
    UNION ALL SELECT 'dim_location', 'natural', municipality FROM dim_location
    UNION ALL SELECT 'dim_profile', 'primary', profile_key::VARCHAR FROM dim_profile
    UNION ALL SELECT 'dim_profile', 'natural', concat_ws('|', age_band, sex) FROM dim_profile
    UNION ALL SELECT 'dim_comorbidity', 'primary', comorbidity_key::VARCHAR FROM dim_comorbidity
    UNION ALL SELECT 'dim_comorbidity', 'natural', concat_ws('|', cardio, diabetes, obesity, lung, smoking, renal)
        FROM dim_comorbidity
    UNION ALL SELECT 'raw_notifications', 'record_id', record_id::VARCHAR FROM raw_notifications
    UNION ALL SELECT 'notification_updates', 'update_id', update_id::VARCHAR FROM notification_updates
    UNION ALL SELECT 'notification_updates', 'record_id', record_id::VARCHAR FROM notification_updates
) AS keys(table_name, key_name, key_value)
GROUP BY ALL
