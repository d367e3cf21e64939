SELECT
    year_choice,
    count(*) FILTER (is_death = 1 AND answers[1] = 'Sim') AS "Cardiovascular",
    count(*) FILTER (is_death = 1 AND answers[2] = 'Sim') AS "Diabetes",
    count(*) FILTER (is_death = 1 AND answers[3] = 'Sim') AS "Obesidade",
    count(*) FILTER (is_death = 1 AND answers[4] = 'Sim') AS "Pulmonar",
    count(*) FILTER (is_death = 1 AND answers[5] = 'Sim') AS "Tabagismo",
    count(*) FILTER (is_death = 1 AND answers[6] = 'Sim') AS "Renal"
FROM $flat_choices
LEFT JOIN $chosen_records USING (year_choice)
GROUP BY year_choice
