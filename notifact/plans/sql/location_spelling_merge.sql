WITH locations AS (
    SELECT *,
        regexp_replace(municipality, '^[\p{Z}\t-\r\x1C-\x1F\x{85}]+|[\p{Z}\t-\r\x1C-\x1F\x{85}]+$', '', 'g') AS stripped
    FROM dim_location
),
mentions AS (
    SELECT stripped, true AS is_record FROM $field_values WHERE field_name = 'municipio'
    UNION ALL SELECT stripped, false FROM locations
)
SELECT coalesce(canonical, municipality) AS municipality, cal_year, count(DISTINCT location_key) AS members,
    coalesce(sum(notifications), 0)::BIGINT AS notifications, sum(is_confirmed)::BIGINT AS confirmed,
    sum(is_death)::BIGINT AS deaths
FROM fact_notification
JOIN dim_date USING (date_key)
JOIN locations USING (location_key)
LEFT JOIN $spelling_groups ON spelling = stripped AND location_key != -1
GROUP BY 1, 2
