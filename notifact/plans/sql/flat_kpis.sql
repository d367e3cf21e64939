SELECT coalesce(cal_year::VARCHAR, 'Todos') AS year_choice, count(*) AS notifications,
    count(*) FILTER (is_confirmed = 1) AS confirmed, count(*) FILTER (is_death = 1) AS deaths
FROM $flat_records
GROUP BY ROLLUP (cal_year)
HAVING cal_year IS DISTINCT FROM 0
