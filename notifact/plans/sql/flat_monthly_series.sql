SELECT year_choice, year_month,
    row_number() OVER (PARTITION BY year_choice ORDER BY year_month = 'NaT', year_month)::INT AS month_order,
    count(*) AS notifications
FROM $chosen_records
GROUP BY year_choice, year_month
