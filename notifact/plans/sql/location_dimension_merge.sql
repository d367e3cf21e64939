WITH unseen AS (
    SELECT municipality FROM $cleaned_records WHERE municipality <> 'DESCONHECIDO' AND length(municipality) <= 150
    EXCEPT
    SELECT municipality FROM dim_location
)
SELECT municipality, location_key, location_key AS stored_key FROM dim_location
UNION ALL
SELECT
    *,
    (SELECT greatest(max(location_key), 0) FROM dim_location)
        + row_number() OVER (ORDER BY municipality),
    NULL
FROM unseen
