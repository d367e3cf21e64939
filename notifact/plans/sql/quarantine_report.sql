SELECT
    concat_ws(
        '; ',
        if(length(datanotificacao) > 50, 'datanotificacao is longer than 50 characters', NULL),
        if(length(municipio) > 150, 'municipio is longer than 150 characters', NULL),
        if(length(idadenadatanotificacao) > 50, 'idadenadatanotificacao is longer than 50 characters', NULL),
        if(length(sexo) > 50, 'sexo is longer than 50 characters', NULL),
        if(length(classificacao) > 150, 'classificacao is longer than 150 characters', NULL),
        if(length(evolucao) > 150, 'evolucao is longer than 150 characters', NULL),
        if(length(comorbidadecardio) > 50, 'comorbidadecardio is longer than 50 characters', NULL),
        if(length(comorbidadediabetes) > 50, 'comorbidadediabetes is longer than 50 characters', NULL),
        if(length(comorbidadeobesidade) > 50, 'comorbidadeobesidade is longer than 50 characters', NULL),
        if(length(comorbidadepulmao) > 50, 'comorbidadepulmao is longer than 50 characters', NULL),
        if(length(comorbidadetabagismo) > 50, 'comorbidadetabagismo is longer than 50 characters', NULL),
        if(length(comorbidaderenal) > 50, 'comorbidaderenal is longer than 50 characters', NULL)
    ) AS reason,
    count(*) AS records, sum(is_confirmed)::BIGINT AS confirmed, sum(is_death)::BIGINT AS deaths
FROM $cleaned_records
WHERE NOT fits
GROUP BY ALL
