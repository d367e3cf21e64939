SELECT year_choice, age_band, sex, count(*) AS deaths
FROM $facts_by_choice
WHERE year_choice IN ('Todos', '2021', '2024') AND is_death = 1 AND age_band IS NOT NULL
GROUP BY ALL
