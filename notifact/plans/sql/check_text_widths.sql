SELECT record_id, field_name, length(stripped)::INT AS value_length,
    if(field_name IN ('municipio', 'classificacao', 'evolucao'), 150, 50) AS width
FROM $field_values
WHERE value_length > width
