-- Every row of the five tables, as lists of column names and of values.
SELECT 'fact_notification' AS table_name, json_keys(to_json(t)) AS names,
    list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
FROM fact_notification AS t
UNION ALL
SELECT 'dim_date' AS table_name, json_keys(to_json(t)) AS names,
    list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
FROM dim_date AS t
UNION ALL
SELECT 'dim_location' AS table_name, json_keys(to_json(t)) AS names,
    list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
FROM dim_location AS t
UNION ALL
SELECT 'dim_profile' AS table_name, json_keys(to_json(t)) AS names,
    list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
FROM dim_profile AS t
UNION ALL
SELECT 'dim_comorbidity' AS table_name, json_keys(to_json(t)) AS names,
    list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
FROM dim_comorbidity AS t
