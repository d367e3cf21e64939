WITH cases AS MATERIALIZED (
    SELECT age_band, is_death, [cardio, diabetes, obesity, lung, smoking, renal] AS answers
    FROM fact_notification JOIN dim_profile USING (profile_key) JOIN dim_comorbidity USING (comorbidity_key)
    WHERE is_confirmed = 1
),
answers AS MATERIALIZED (
    SELECT age_band, is_death, unnest(range(1, 7)) AS question, unnest(answers) AS answer FROM cases
)
SELECT comorbidity, age_band,
    count(*) FILTER (answer = 'Sim') AS cases_with, count(*) FILTER (answer = 'Sim' AND is_death = 1) AS deaths_with,
    count(*) FILTER (answer = 'Não') AS cases_without,
    count(*) FILTER (answer = 'Não' AND is_death = 1) AS deaths_without,
    (deaths_with / nullif(cases_with, 0)) / (nullif(deaths_without, 0) / cases_without) AS risk_ratio
FROM answers JOIN $comorbidity_labels USING (question)
GROUP BY comorbidity, age_band
