SELECT *
FROM (SELECT unnest(['Todos', cal_year::VARCHAR]) AS year_choice, * FROM $flat_records)
JOIN $flat_choices USING (year_choice)
