WITH facts AS (SELECT * FROM $facts_by_choice JOIN $calendar_choices USING (year_choice)),
labels AS (
    SELECT 'kpi' AS panel, unnest(['notifications', 'confirmed', 'deaths']) AS label
    UNION ALL SELECT 'pyramid', unnest(['M ', 'F ']) || age_band FROM $age_bands
    UNION ALL SELECT 'comorbidity', comorbidity FROM $comorbidity_labels
),
amounts AS (
    SELECT year_choice, 'kpi' AS panel, unnest(['notifications', 'confirmed', 'deaths']) AS label,
        unnest([notifications, is_confirmed, is_death]) AS amount
    FROM facts
    UNION ALL SELECT year_choice, 'pyramid', sex || ' ' || age_band, 1 FROM facts WHERE is_death = 1
    UNION ALL SELECT year_choice, 'comorbidity', comorbidity, 1
        FROM facts JOIN $comorbidity_labels ON answers[question] = 'Sim' WHERE is_death = 1
)
SELECT year_choice, panel, label, coalesce(sum(amount), 0)::BIGINT AS total
FROM (SELECT unnest((SELECT list(year_choice) FROM $calendar_choices)) AS year_choice, * FROM labels)
LEFT JOIN amounts USING (year_choice, panel, label)
GROUP BY ALL
UNION ALL
SELECT year_choice, 'month', year_month, coalesce(sum(notifications), 0)::BIGINT
FROM facts WHERE date_key > 0 GROUP BY ALL
UNION ALL
SELECT year_choice, 'municipality', municipality || '|' || cal_year, coalesce(sum(notifications), 0)::BIGINT AS total
FROM facts WHERE date_key > 0 AND municipality IS NOT NULL
GROUP BY year_choice, municipality, cal_year
QUALIFY row_number() OVER (PARTITION BY year_choice ORDER BY total DESC, municipality, cal_year) <= 10
