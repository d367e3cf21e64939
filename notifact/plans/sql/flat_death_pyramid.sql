SELECT year_choice, age_band, band_order::INT AS band_order,
    count(*) FILTER (sexo = 'M') AS male, count(*) FILTER (sexo = 'F') AS female, -male AS male_signed
FROM (SELECT unnest((SELECT list(year_choice) FROM $flat_choices)) AS year_choice, * FROM $age_bands)
LEFT JOIN (SELECT * FROM $chosen_records WHERE is_death = 1) USING (year_choice, age_band)
GROUP BY year_choice, age_band, band_order
