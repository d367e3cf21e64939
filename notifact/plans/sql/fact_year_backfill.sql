SELECT coalesce(cal_year, 0) AS cal_year, coalesce(municipality, 'DESCONHECIDO') AS municipality,
    count(*) AS facts, sum(is_confirmed)::BIGINT AS confirmed, sum(is_death)::BIGINT AS deaths
FROM (
    SELECT cal_year, municipality, is_confirmed, is_death
    FROM fact_notification LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_location USING (location_key)
    WHERE cal_year IS DISTINCT FROM 2023
    UNION ALL
    SELECT 2023, municipality, is_confirmed, is_death FROM $cleaned_records WHERE fits AND year(cal_date) = 2023
)
GROUP BY 1, 2
