SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id, count(*) AS copies,
    (count(*) - 1) * max(is_death) AS surplus_deaths
FROM $cleaned_records
GROUP BY datanotificacao, municipio, idadenadatanotificacao, sexo, classificacao, evolucao,
    comorbidadecardio, comorbidadediabetes, comorbidadeobesidade, comorbidadepulmao, comorbidadetabagismo,
    comorbidaderenal
HAVING count(*) > 1
