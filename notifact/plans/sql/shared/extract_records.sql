-- The records of the delivered files, with what their file's header offers.
WITH lines AS $split_lines,
headers AS (SELECT file_name, [lower(cell) FOR cell IN cells] AS names FROM lines WHERE number = 1),
records AS (
    SELECT file_name, number, names, [
        if(cell IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan',
            '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, cell) FOR cell IN cells
    ] AS cells
    FROM lines JOIN headers USING (file_name)
    WHERE number > 1
)
SELECT
    file_name,
    number - 1 AS file_position,
    cells[list_position(names, 'datanotificacao')] AS datanotificacao,
    cells[list_position(names, 'municipio')] AS municipio,
    cells[list_position(names, 'idadenadatanotificacao')] AS idadenadatanotificacao,
    cells[list_position(names, 'sexo')] AS sexo,
    cells[list_position(names, 'classificacao')] AS classificacao,
    cells[list_position(names, 'evolucao')] AS evolucao,
    cells[list_position(names, 'comorbidadecardio')] AS comorbidadecardio,
    cells[list_position(names, 'comorbidadediabetes')] AS comorbidadediabetes,
    cells[list_position(names, 'comorbidadeobesidade')] AS comorbidadeobesidade,
    cells[list_position(names, 'comorbidadepulmao')] AS comorbidadepulmao,
    cells[list_position(names, 'comorbidadetabagismo')] AS comorbidadetabagismo,
    cells[list_position(names, 'comorbidaderenal')] AS comorbidaderenal,
    list_has_all(
        names, ['datanotificacao', 'municipio', 'idadenadatanotificacao', 'sexo', 'classificacao', 'evolucao']
    ) AS has_core_fields,
    has_core_fields AND list_has_all(names, [
        'comorbidadecardio', 'comorbidadediabetes', 'comorbidadeobesidade', 'comorbidadepulmao',
        'comorbidadetabagismo', 'comorbidaderenal'
    ]) AS has_all_fields
FROM records
