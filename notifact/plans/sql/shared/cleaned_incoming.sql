-- The rows of a relation named `incoming`, cleaned, with all that the warehouse derives from them.
WITH cleaned AS (
    SELECT
        COLUMNS('_id$|^received_at$|^file_name$'),
        regexp_replace(
            coalesce(COLUMNS('^(data|municipio|idade|sexo|classif|evolucao|comorbidade).*'), 'DESCONHECIDO'),
            '^[\p{Z}\t-\r\x1C-\x1F\x{85}]+|[\p{Z}\t-\r\x1C-\x1F\x{85}]+$', '', 'g'
        ) AS "\0"
    FROM incoming
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(datanotificacao, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(datanotificacao, '%d/%m/%Y')::DATE END AS written_date,
        CASE WHEN year(written_date) BETWEEN 2020 AND 2026 THEN written_date END AS cal_date,
        CASE WHEN regexp_full_match(idadenadatanotificacao, '[0-9]+')
            THEN try_cast(idadenadatanotificacao AS INT) END AS strict_age,
        CASE WHEN regexp_full_match(idadenadatanotificacao, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(trunc(try_cast(idadenadatanotificacao AS DOUBLE)) AS INT) END AS lenient_age
    FROM cleaned
)
SELECT
    parsed.*,
    coalesce(strftime(cal_date, '%Y-%m'), 'N/A') AS year_month,
    municipio AS municipality,
    if(strict_age IS NULL, 'DESCONHECIDO', strict.age_band) AS age_band,
    if(lenient_age IS NULL, 'DESCONHECIDO', lenient.age_band) AS lenient_band,
    sexo AS sex,
    comorbidadecardio AS cardio,
    comorbidadediabetes AS diabetes,
    comorbidadeobesidade AS obesity,
    comorbidadepulmao AS lung,
    comorbidadetabagismo AS smoking,
    comorbidaderenal AS renal,
    (classificacao = 'Confirmados')::INT AS is_confirmed,
    (evolucao = 'Óbito pelo COVID-19')::INT AS is_death,
    list_max([length(answer) FOR answer IN [cardio, diabetes, obesity, lung, smoking, renal]]) <= 50 AS answers_fit,
    answers_fit
        AND greatest(length(datanotificacao), length(idadenadatanotificacao), length(sexo)) <= 50
        AND greatest(length(municipio), length(classificacao), length(evolucao)) <= 150 AS fits
FROM parsed
JOIN $age_bands AS strict ON strict.band_order = least(strict_age // 10, 8) + 1
JOIN $age_bands AS lenient ON lenient.band_order = least(greatest(lenient_age, 0) // 10, 8) + 1
