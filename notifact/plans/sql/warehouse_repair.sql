SELECT coalesce(d.date_key, -1) AS date_key, coalesce(l.location_key, -1) AS location_key,
    coalesce(p.profile_key, -1) AS profile_key, coalesce(c.comorbidity_key, -1) AS comorbidity_key,
    notifications, is_confirmed, is_death,
    concat_ws(
        ',',
        if(f.date_key IS DISTINCT FROM coalesce(d.date_key, -1), 'date_key', NULL),
        if(f.location_key IS DISTINCT FROM coalesce(l.location_key, -1), 'location_key', NULL),
        if(f.profile_key IS DISTINCT FROM coalesce(p.profile_key, -1), 'profile_key', NULL),
        if(f.comorbidity_key IS DISTINCT FROM coalesce(c.comorbidity_key, -1), 'comorbidity_key', NULL)
    ) AS repaired_keys
FROM fact_notification AS f
LEFT JOIN dim_date AS d ON d.date_key = f.date_key
LEFT JOIN dim_location AS l ON l.location_key = f.location_key
LEFT JOIN dim_profile AS p ON p.profile_key = f.profile_key
LEFT JOIN dim_comorbidity AS c ON c.comorbidity_key = f.comorbidity_key
