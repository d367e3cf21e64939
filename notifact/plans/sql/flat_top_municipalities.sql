SELECT year_choice, row_number() OVER (PARTITION BY year_choice ORDER BY count(*) DESC, municipio)::INT AS place,
    municipio AS municipality, count(*) AS notifications
FROM $chosen_records
WHERE municipio IS NOT NULL
GROUP BY year_choice, municipio
QUALIFY place <= 10
