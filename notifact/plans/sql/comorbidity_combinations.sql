WITH RECURSIVE dead AS MATERIALIZED (
    SELECT row_number() OVER () AS death, [cardio, diabetes, obesity, lung, smoking, renal] AS answers
    FROM fact_notification JOIN dim_comorbidity USING (comorbidity_key)
    WHERE is_death = 1
),
had AS (
    SELECT death, question, comorbidity, count(*) OVER (PARTITION BY question) / (SELECT count(*) FROM dead) AS share
    FROM dead JOIN $comorbidity_labels ON answers[question] = 'Sim'
),
subsets AS (
    SELECT death, question, comorbidity AS combination, 1 AS set_size, share AS by_chance FROM had
    UNION ALL
    SELECT had.death, had.question, combination || '+' || comorbidity, set_size + 1, by_chance * share
    FROM subsets JOIN had ON had.death = subsets.death AND had.question > subsets.question
)
SELECT combination, set_size, count(*) AS deaths, count(*) / (SELECT count(*) FROM dead) AS support,
    count(*) / (SELECT count(*) FROM dead) / min(by_chance) AS lift
FROM subsets
GROUP BY combination, set_size
