SELECT record_id, coalesce(date_key, -1) AS date_key, coalesce(location_key, -1) AS location_key,
    coalesce(profile_key, -1) AS profile_key, coalesce(comorbidity_key, -1) AS comorbidity_key,
    1 AS notifications, is_confirmed, is_death, coalesce(cal_year, 0) AS fact_year
FROM $cleaned_records
LEFT JOIN dim_date ON dim_date.cal_date = written_date
LEFT JOIN dim_location USING (municipality)
LEFT JOIN dim_profile USING (age_band, sex)
LEFT JOIN dim_comorbidity USING (cardio, diabetes, obesity, lung, smoking, renal)
