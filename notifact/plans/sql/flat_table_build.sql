SELECT record_id, cal_date, year_month, cal_year, is_confirmed, is_death, age FROM $flat_records
