WITH rated AS (
    SELECT municipality, is_death, avg(is_death) OVER (PARTITION BY profile_key) AS rate
    FROM fact_notification JOIN dim_location USING (location_key) JOIN dim_profile USING (profile_key)
    WHERE is_confirmed = 1
)
SELECT municipality, count(*) AS cases, sum(is_death)::BIGINT AS deaths, deaths / cases AS fatality,
    sum(rate) AS expected_deaths, deaths / nullif(expected_deaths, 0) AS death_ratio
FROM rated
GROUP BY municipality
