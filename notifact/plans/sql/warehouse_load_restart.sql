WITH sizes AS (
    SELECT
        count(*) AS staging,
        count(*) AS fact_notification,
        2558::BIGINT AS dim_date,
        1 + count(DISTINCT municipality) FILTER (municipality <> 'DESCONHECIDO') AS dim_location,
        1 + count(DISTINCT [age_band, sex]) FILTER ([age_band, sex] <> repeat(['DESCONHECIDO'], 2)) AS dim_profile,
        1 + count(DISTINCT answers) FILTER (answers <> repeat(['Não'], 6)) AS dim_comorbidity
    FROM (SELECT *, [cardio, diabetes, obesity, lung, smoking, renal] AS answers FROM $cleaned_records WHERE fits)
)
SELECT unnest(['recovered', 'repeated']) AS run_name, table_name, row_count, 0::BIGINT AS changed_keys
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE row_count)
