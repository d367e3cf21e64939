WITH answers AS (
    SELECT year_choice, unnest(range(1, 7)) AS question, unnest(answers) AS answer
    FROM $chosen_records
    WHERE is_death = 1
),
counts AS (
    SELECT year_choice, comorbidity, count(*) FILTER (answer = 'Sim') AS deaths
    FROM (SELECT unnest((SELECT list(year_choice) FROM $flat_choices)) AS year_choice, * FROM $comorbidity_labels)
    LEFT JOIN answers USING (year_choice, question)
    GROUP BY ALL
)
SELECT year_choice, row_number() OVER (PARTITION BY year_choice ORDER BY deaths DESC, comorbidity)::INT AS place,
    comorbidity, deaths
FROM counts
QUALIFY place <= 5
