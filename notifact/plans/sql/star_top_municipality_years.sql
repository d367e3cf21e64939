WITH sums AS (
    SELECT year_choice, municipality, cal_year, coalesce(sum(notifications), 0)::BIGINT AS notifications
    FROM $facts_by_choice
    JOIN $star_choices USING (year_choice)
    WHERE date_key > 0 AND municipality IS NOT NULL
    GROUP BY ALL
)
SELECT year_choice,
    row_number() OVER (PARTITION BY year_choice ORDER BY notifications DESC, municipality, cal_year)::INT AS place,
    municipality, cal_year::VARCHAR AS year_text, notifications
FROM sums
QUALIFY place <= 10
