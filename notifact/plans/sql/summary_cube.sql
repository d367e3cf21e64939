SELECT grouping(cal_year, municipality, age_band, sex)::INT AS rolled_up,
    coalesce(cal_year::VARCHAR, 'Todos') AS year_text, coalesce(municipality, 'Todos') AS municipality,
    coalesce(age_band, 'Todos') AS age_band, coalesce(sex, 'Todos') AS sex,
    coalesce(sum(notifications), 0)::BIGINT AS notifications, sum(is_confirmed)::BIGINT AS confirmed,
    sum(is_death)::BIGINT AS deaths
FROM fact_notification
JOIN dim_date USING (date_key)
JOIN dim_location USING (location_key)
JOIN dim_profile USING (profile_key)
GROUP BY CUBE (cal_year, municipality, age_band, sex)
HAVING count(*) > 0
