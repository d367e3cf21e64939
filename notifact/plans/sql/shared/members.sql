SELECT 'dim_date' AS dimension_name, 'date_key' AS key_column, date_key AS member_key,
    concat_ws('|', cal_date, cal_year, cal_month, year_month) AS attributes, cal_date = '1900-01-01' AS is_unknown
FROM dim_date
UNION ALL
SELECT 'dim_location', 'location_key', location_key, municipality, municipality = 'DESCONHECIDO' FROM dim_location
UNION ALL
SELECT 'dim_profile', 'profile_key', profile_key, concat_ws('|', age_band, sex) AS attributes,
    attributes = 'DESCONHECIDO|DESCONHECIDO'
FROM dim_profile
UNION ALL
SELECT 'dim_comorbidity', 'comorbidity_key', comorbidity_key,
    concat_ws('|', cardio, diabetes, obesity, lung, smoking, renal) AS attributes,
    attributes = 'Não|Não|Não|Não|Não|Não'
FROM dim_comorbidity
