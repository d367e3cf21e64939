SELECT table_name, key_name, sum(occurrences)::BIGINT AS row_count,
    count(*) FILTER (occurrences > 1) AS repeated_values, row_count - count(*) AS surplus_rows,
    surplus_rows = 0 AS passed
FROM $key_values
GROUP BY table_name, key_name
