WITH records AS $cleaned_records,
created AS (SELECT DISTINCT lenient_band AS age_band, sex, true AS exists_leniently FROM records),
sought AS (SELECT age_band, sex, count(*) AS records FROM records GROUP BY ALL)
SELECT age_band, sex, coalesce(exists_leniently, age_band = 'DESCONHECIDO' AND sex = 'DESCONHECIDO') AS is_member,
    coalesce(records, 0) AS lookups, if(is_member, 0, lookups) AS lost
FROM created FULL JOIN sought USING (age_band, sex)
