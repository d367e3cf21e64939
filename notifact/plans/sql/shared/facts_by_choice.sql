-- The facts found in the calendar, once for 'Todos' and once for their year.
WITH described AS MATERIALIZED (
    SELECT *, [cardio, diabetes, obesity, lung, smoking, renal] AS answers
    FROM fact_notification
    JOIN dim_date USING (date_key)
    LEFT JOIN dim_location USING (location_key)
    LEFT JOIN dim_profile USING (profile_key)
    LEFT JOIN dim_comorbidity USING (comorbidity_key)
)
SELECT 'Todos' AS year_choice, * FROM described
UNION ALL
SELECT cal_year::VARCHAR, * FROM described
