SELECT key_column, member_key, is_death
FROM fact_notification
UNPIVOT (member_key FOR key_column IN (date_key, location_key, profile_key, comorbidity_key))
