SELECT year_choice, age_band, band_order::INT AS band_order,
    count(*) FILTER (sex = 'M') AS male, count(*) FILTER (sex = 'F') AS female, -male AS male_signed
FROM (SELECT unnest((SELECT list(year_choice) FROM $star_choices)) AS year_choice, * FROM $age_bands)
LEFT JOIN (SELECT * FROM $facts_by_choice WHERE is_death = 1) USING (year_choice, age_band)
GROUP BY year_choice, age_band, band_order
