WITH RECURSIVE observed AS (
    SELECT municipality, if(age_band IN (SELECT age_band FROM $age_bands), age_band, '?') AS seen_band,
        if(sex IN ('M', 'F'), sex, '?') AS seen_sex, count(*) AS deaths
    FROM fact_notification JOIN dim_location USING (location_key) JOIN dim_profile USING (profile_key)
    WHERE is_death = 1
    GROUP BY 1, 2, 3
),
cells AS (
    SELECT unnest((SELECT list(DISTINCT municipality) FROM observed)) AS municipality, age_band, sex
    FROM (SELECT age_band, unnest(['M', 'F']) AS sex FROM $age_bands)
),
agreeing AS (
    SELECT * FROM cells JOIN observed USING (municipality)
    WHERE seen_band IN (age_band, '?') AND seen_sex IN (sex, '?')
),
iterations AS (
    SELECT *, 0 AS step, 1::DOUBLE AS value FROM cells
    UNION ALL
    SELECT municipality, age_band, sex, step + 1, coalesce(sum(share), 0)
    FROM (
        SELECT *, deaths * value / sum(value) OVER (PARTITION BY municipality, seen_band, seen_sex) AS share
        FROM iterations LEFT JOIN agreeing USING (municipality, age_band, sex)
        WHERE step < 20
    )
    GROUP BY ALL
)
SELECT municipality, age_band, sex, coalesce(deaths, 0) AS known_deaths, value AS allocated_deaths
FROM iterations
LEFT JOIN (SELECT * FROM agreeing WHERE '?' NOT IN (seen_band, seen_sex)) USING (municipality, age_band, sex)
WHERE step = 20
