WITH used AS (
    SELECT cal_date, delay FROM $delayed_records WHERE received_on <= '2022-01-31' AND delay BETWEEN 0 AND 28
),
days AS (SELECT DATE '2022-01-31' - lag::INT AS cal_date, lag::INT AS lag_days FROM range(28) AS lags(lag)),
counted AS (
    SELECT *,
        (SELECT count(*) FROM used WHERE used.cal_date = days.cal_date) AS reported,
        (SELECT avg((delay <= lag_days)::INT) FROM used WHERE used.cal_date <= '2022-01-03') AS completeness
    FROM days
)
SELECT *, reported / nullif(completeness, 0) AS estimate FROM counted
