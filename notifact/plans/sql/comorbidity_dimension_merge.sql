WITH unseen AS (
    SELECT cardio, diabetes, obesity, lung, smoking, renal FROM $cleaned_records WHERE answers_fit
    EXCEPT
    SELECT cardio, diabetes, obesity, lung, smoking, renal FROM dim_comorbidity
)
SELECT cardio, diabetes, obesity, lung, smoking, renal, comorbidity_key, comorbidity_key AS stored_key
FROM dim_comorbidity
UNION ALL
SELECT
    *,
    (SELECT greatest(max(comorbidity_key), 0) FROM dim_comorbidity)
        + row_number() OVER (ORDER BY cardio, diabetes, obesity, lung, smoking, renal),
    NULL
FROM unseen
