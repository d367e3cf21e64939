SELECT 'Todos' AS year_choice UNION SELECT cal_year::VARCHAR FROM dim_date WHERE cal_year > 0
