SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_on, (received_on - cal_date)::INT AS delay
FROM $cleaned_records
