WITH unseen AS (
    SELECT lenient_band AS age_band, sex FROM $cleaned_records WHERE length(sex) <= 50
    EXCEPT
    SELECT age_band, sex FROM dim_profile
)
SELECT age_band, sex, profile_key, profile_key AS stored_key FROM dim_profile
UNION ALL
SELECT
    *,
    (SELECT greatest(max(profile_key), 0) FROM dim_profile)
        + row_number() OVER (ORDER BY age_band, sex),
    NULL
FROM unseen
