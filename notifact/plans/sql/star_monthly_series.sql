SELECT year_choice, year_month, row_number() OVER (PARTITION BY year_choice ORDER BY year_month)::INT AS month_order,
    coalesce(sum(notifications), 0)::BIGINT AS notifications
FROM $facts_by_choice
JOIN $star_choices USING (year_choice)
WHERE date_key > 0
GROUP BY year_choice, year_month
