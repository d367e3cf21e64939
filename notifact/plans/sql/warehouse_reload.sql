SELECT coalesce(date_key, strftime(records.cal_date, '%Y%m%d')::BIGINT, -1) AS date_key,
    municipality, age_band, sex, cardio, diabetes, obesity, lung, smoking, renal,
    1 AS notifications, is_confirmed, is_death,
    location_key AS stored_location_key, profile_key AS stored_profile_key, comorbidity_key AS stored_comorbidity_key
FROM $cleaned_records AS records
LEFT JOIN (SELECT cal_date, min(date_key) AS date_key FROM dim_date GROUP BY ALL) AS days
    ON days.cal_date = written_date
LEFT JOIN (SELECT * EXCLUDE location_key, min(location_key) AS location_key FROM dim_location GROUP BY ALL)
    USING (municipality)
LEFT JOIN (SELECT * EXCLUDE profile_key, min(profile_key) AS profile_key FROM dim_profile GROUP BY ALL)
    USING (age_band, sex)
LEFT JOIN (SELECT * EXCLUDE comorbidity_key, min(comorbidity_key) AS comorbidity_key FROM dim_comorbidity GROUP BY ALL)
    USING (cardio, diabetes, obesity, lung, smoking, renal)
WHERE fits
