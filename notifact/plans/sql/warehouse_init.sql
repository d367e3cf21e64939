WITH seeds(table_name, seed) AS (
    VALUES ('dim_date', '1900-01-01|0|0|N/A'), ('dim_location', 'DESCONHECIDO'),
        ('dim_profile', 'DESCONHECIDO|DESCONHECIDO'), ('dim_comorbidity', 'Não|Não|Não|Não|Não|Não')
),
stored AS (
    SELECT table_name, seed, count(member_key) AS members, max(member_key) AS high_key,
        count(*) FILTER (member_key = -1 OR is_unknown) = 0 AS gains_seed,
        max(attributes) FILTER (member_key = -1) AS unknown_member
    FROM seeds LEFT JOIN $members ON dimension_name = table_name
    GROUP BY ALL
)
SELECT 'stored' AS warehouse, table_name, members + gains_seed::INT AS row_count,
    if(gains_seed, seed, unknown_member) AS unknown_member, greatest(high_key, 0) AS high_key
FROM stored
UNION ALL SELECT 'stored', 'fact_notification', count(*), NULL, NULL FROM fact_notification
UNION ALL SELECT 'stored', 'staging', 0, NULL, NULL
UNION ALL SELECT 'empty', table_name, 1, seed, 0 FROM seeds
UNION ALL SELECT 'empty', unnest(['staging', 'fact_notification']), 0, NULL, NULL
