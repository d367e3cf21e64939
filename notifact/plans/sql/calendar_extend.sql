SELECT *, false AS is_new FROM dim_date
UNION ALL
SELECT strftime(day, '%Y%m%d')::BIGINT AS key, day::DATE, year(day)::INT, month(day)::INT, strftime(day, '%Y-%m'), true
FROM generate_series(DATE '2020-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(day)
WHERE key NOT IN (SELECT date_key FROM dim_date) AND day::DATE NOT IN (SELECT cal_date FROM dim_date)
