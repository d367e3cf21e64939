WITH mentions AS (SELECT stripped, true AS is_record FROM $field_values WHERE field_name = 'municipio')
SELECT * FROM $spelling_groups
