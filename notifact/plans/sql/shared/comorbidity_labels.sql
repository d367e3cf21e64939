SELECT * FROM (
    VALUES (1, 'Cardiovascular'), (2, 'Diabetes'), (3, 'Obesidade'), (4, 'Pulmonar'), (5, 'Tabagismo'), (6, 'Renal')
) AS labels(question, comorbidity)
