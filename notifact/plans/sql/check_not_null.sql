SELECT table_name, column_name, table_name LIKE 'dim%' OR column_name IN ('is_confirmed', 'is_death') AS required,
    count(*) AS row_count, count(*) - count(cell) AS null_rows, NOT required OR null_rows = 0 AS passed
FROM (SELECT table_name, unnest(names) AS column_name, unnest(cells) AS cell FROM $star_rows)
GROUP BY table_name, column_name
