SELECT * FROM $key_values WHERE occurrences > 1
