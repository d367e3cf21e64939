SELECT year(cal_date)::INT AS cal_year, is_death, count(*) AS records, quantile_disc(strict_age, 0.25) AS age_p25,
    quantile_disc(strict_age, 0.5) AS age_p50, quantile_disc(strict_age, 0.75) AS age_p75
FROM $cleaned_records
WHERE cal_date IS NOT NULL AND strict_age <= 119
GROUP BY ALL
