WITH incoming AS $versions,
starts AS (
    SELECT record_id, version_id, classificacao, evolucao, max(received_at) OVER in_order AS valid_from
    FROM $cleaned_incoming
    WINDOW in_order AS (PARTITION BY record_id ORDER BY version_id)
    QUALIFY [classificacao, evolucao] IS DISTINCT FROM lag([classificacao, evolucao]) OVER in_order
)
SELECT record_id, (row_number() OVER in_order)::INT AS period_number, classificacao, evolucao, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY record_id ORDER BY version_id)
