SELECT cal_date, cal_year, year_month, municipality, age_band, sex, cardio, diabetes, obesity, lung, smoking, renal,
    notifications, is_confirmed, is_death
FROM fact_notification
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_profile USING (profile_key)
LEFT JOIN dim_comorbidity USING (comorbidity_key)
