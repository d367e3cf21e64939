SELECT record_id, datanotificacao, municipio, idadenadatanotificacao, sexo, classificacao, evolucao,
    comorbidadecardio, comorbidadediabetes, comorbidadeobesidade, comorbidadepulmao, comorbidadetabagismo,
    comorbidaderenal
FROM $cleaned_records
WHERE fits
