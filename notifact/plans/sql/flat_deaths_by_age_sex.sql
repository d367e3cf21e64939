SELECT year_choice, age_band, sexo AS sex, count(*) AS deaths
FROM $chosen_records
WHERE is_death = 1 AND age_band IS NOT NULL AND sexo IS NOT NULL
GROUP BY ALL
