WITH counted AS (SELECT *, count(value) OVER (PARTITION BY field_name, value) AS occurrences FROM $field_values)
SELECT field_name, count(*) FILTER (value IS NULL) AS null_rows, count(*) FILTER (stripped = '') AS blank_rows,
    count(*) FILTER (stripped NOT IN ('', value)) AS padded_rows, count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length, first(value ORDER BY occurrences DESC, value) AS top_value,
    max(occurrences) AS top_rows
FROM counted
GROUP BY ALL
