WITH days AS (
    SELECT municipality, cal_date, sum(notifications)::BIGINT AS notifications, sum(is_death) AS deaths
    FROM $located_facts
    GROUP BY ALL
)
SELECT municipality, cal_date, notifications,
    sum(notifications) OVER (by_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7 AS mean_7d,
    (sum(notifications) OVER by_day)::BIGINT AS running_notifications,
    (sum(deaths) OVER by_day)::BIGINT AS running_deaths
FROM days
WINDOW by_day AS (PARTITION BY municipality ORDER BY cal_date)
