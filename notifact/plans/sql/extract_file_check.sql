WITH lines AS $split_lines,
headers AS (SELECT file_name, [lower(cell) FOR cell IN cells] AS names FROM lines WHERE number = 1),
shapes AS (
    SELECT file_name, count(*) AS filled, count(*) FILTER (len(cells) < len(names)) AS short,
        count(*) FILTER (len(cells) > len(names)) AS long
    FROM lines JOIN headers USING (file_name)
    GROUP BY ALL
),
files AS (SELECT file_name, list(line_bytes ORDER BY line_id) AS content FROM extract_lines GROUP BY ALL),
checked AS (
    SELECT *, [
        field FOR field IN [
            'datanotificacao', 'municipio', 'idadenadatanotificacao', 'sexo', 'classificacao', 'evolucao',
            'comorbidadecardio', 'comorbidadediabetes', 'comorbidadeobesidade', 'comorbidadepulmao',
            'comorbidadetabagismo', 'comorbidaderenal'
        ] IF NOT list_contains(coalesce(names, []), field)
    ] AS missing
    FROM files LEFT JOIN headers USING (file_name) LEFT JOIN shapes USING (file_name)
)
SELECT file_name, coalesce(filled - 1, 0) AS records, len(content) - coalesce(filled, 0) AS blank_lines,
    coalesce(short, 0) AS short_records, coalesce(long, 0) AS long_records,
    coalesce(array_to_string(missing, ','), '') AS missing_fields,
    CASE WHEN missing = [] THEN 'warehouse' WHEN missing[1] LIKE 'comorbidade%' THEN 'flat' ELSE 'none' END
        AS usable_for,
    nullif(min(file_name) OVER (PARTITION BY content), file_name) AS copy_of
FROM checked
