SELECT * REPLACE (coalesce(notifications, 0) AS notifications), date_trunc('week', cal_date)::DATE AS week_start
FROM fact_notification
JOIN dim_date USING (date_key)
JOIN dim_location USING (location_key)
WHERE date_key > 0
