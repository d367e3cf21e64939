WITH stored AS (
    SELECT year_month, municipality, count(*) AS now
    FROM fact_notification JOIN dim_date USING (date_key) JOIN dim_location USING (location_key)
    GROUP BY ALL
),
arriving AS (SELECT year_month, municipality, count(*) AS later FROM $cleaned_records GROUP BY ALL)
SELECT year_month, municipality, coalesce(now, 0) AS stored_rows, coalesce(later, 0) AS incoming_rows,
    CASE WHEN now IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' WHEN now = later THEN 'same'
        ELSE 'changed' END AS verdict
FROM stored FULL JOIN arriving USING (year_month, municipality)
