WITH both_paths AS (
    SELECT true AS flat, cal_date, is_confirmed, is_death FROM $flat_records
    UNION ALL
    SELECT false, cal_date, is_confirmed, is_death FROM $cleaned_records
)
SELECT coalesce(strftime(cal_date, '%Y-%m'), 'undated') AS year_month,
    count(*) FILTER (flat) AS flat_notifications, count(*) FILTER (NOT flat) AS star_notifications,
    count(*) FILTER (flat AND is_confirmed = 1) AS flat_confirmed,
    count(*) FILTER (NOT flat AND is_confirmed = 1) AS star_confirmed,
    count(*) FILTER (flat AND is_death = 1) AS flat_deaths, count(*) FILTER (NOT flat AND is_death = 1) AS star_deaths,
    (flat_notifications, flat_confirmed, flat_deaths) = (star_notifications, star_confirmed, star_deaths) AS agree
FROM both_paths
GROUP BY 1
