WITH incoming AS (SELECT * FROM $versions WHERE is_latest)
SELECT year_month, municipality, count(*) AS notifications, sum(is_confirmed)::BIGINT AS confirmed,
    sum(is_death)::BIGINT AS deaths
FROM $cleaned_incoming
GROUP BY ALL
