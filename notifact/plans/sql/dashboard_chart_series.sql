WITH entries AS MATERIALIZED $star_panels
SELECT year_choice, panel AS chart, row_number() OVER (PARTITION BY year_choice ORDER BY label)::INT AS draw_order,
    label, total
FROM entries WHERE panel = 'month'
UNION ALL
SELECT year_choice, panel,
    row_number() OVER (
        PARTITION BY year_choice, panel ORDER BY total, regexp_replace(label, '\|[0-9]+$', '') DESC, label DESC
    )::INT,
    label, total
FROM entries WHERE panel IN ('municipality', 'comorbidity')
UNION ALL
SELECT year_choice, if(label[1] = 'M', 'male', 'female'), band_order::INT, age_band, if(label[1] = 'M', -total, total)
FROM entries JOIN $age_bands ON label[3:] = age_band WHERE panel = 'pyramid'
