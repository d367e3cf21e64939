SELECT DISTINCT cal_year FROM $flat_records WHERE cal_date IS NOT NULL
