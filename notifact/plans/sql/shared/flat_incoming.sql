-- The rows of a relation named `incoming`, as the flat dashboard reads them.
WITH parsed AS (
    SELECT
        *,
        CASE
            WHEN contains(datanotificacao, '0000') THEN NULL
            WHEN regexp_full_match(datanotificacao, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(datanotificacao, '%d/%m/%Y')
            WHEN regexp_full_match(datanotificacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(datanotificacao, '%Y-%m-%d')
        END::DATE AS cal_date,
        regexp_extract(
            idadenadatanotificacao, '^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*$', 1
        ) AS age_text,
        coalesce(try_cast(trunc(try_cast(age_text AS DOUBLE)) AS INT), 0) AS age
    FROM incoming
)
SELECT
    parsed.*,
    coalesce(strftime(cal_date, '%Y-%m'), 'NaT') AS year_month,
    coalesce(year(cal_date), 0)::INT AS cal_year,
    (classificacao IS NOT DISTINCT FROM 'Confirmados')::INT AS is_confirmed,
    (evolucao IS NOT DISTINCT FROM 'Óbito pelo COVID-19')::INT AS is_death,
    CASE WHEN age BETWEEN 0 AND 119 THEN bands.age_band END AS age_band,
    list_value(*COLUMNS('^comorbidade')) AS answers
FROM parsed
JOIN $age_bands AS bands ON band_order = least(greatest(age, 0) // 10, 8) + 1
