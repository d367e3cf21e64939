WITH members AS (
    SELECT municipio, idadenadatanotificacao, sexo,
        min(if(received_at < TIMESTAMPTZ '2022-01-01 00:00:00+00', 1, 2)) AS load_number
    FROM $cleaned_records
    WHERE [municipio, idadenadatanotificacao, sexo] <> repeat(['DESCONHECIDO'], 3)
    GROUP BY ALL
)
SELECT municipio, idadenadatanotificacao, sexo,
    row_number() OVER (ORDER BY load_number, municipio, idadenadatanotificacao, sexo) AS member_key, load_number
FROM members
UNION ALL
SELECT 'DESCONHECIDO', 'DESCONHECIDO', 'DESCONHECIDO', -1, 0
