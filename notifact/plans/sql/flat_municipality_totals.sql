SELECT year_choice, municipio AS municipality, count(*) AS notifications
FROM $chosen_records
WHERE municipio IS NOT NULL
GROUP BY ALL
