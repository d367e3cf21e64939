SELECT record_id, received_at, update_id,
    datanotificacao, municipio, idadenadatanotificacao, sexo, classificacao, evolucao,
    comorbidadecardio, comorbidadediabetes, comorbidadeobesidade, comorbidadepulmao, comorbidadetabagismo,
    comorbidaderenal,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN has_original THEN 'updated' ELSE 'inserted' END AS merge_action
FROM $versions
WHERE is_latest
