SELECT
    municipality,
    sum(if(cal_year = 2020, notifications, 0))::BIGINT AS y2020,
    sum(if(cal_year = 2021, notifications, 0))::BIGINT AS y2021,
    sum(if(cal_year = 2022, notifications, 0))::BIGINT AS y2022,
    sum(if(cal_year = 2023, notifications, 0))::BIGINT AS y2023,
    sum(if(cal_year = 2024, notifications, 0))::BIGINT AS y2024,
    sum(if(cal_year = 2025, notifications, 0))::BIGINT AS y2025,
    sum(if(cal_year = 2026, notifications, 0))::BIGINT AS y2026,
    sum(notifications)::BIGINT AS total
FROM $located_facts
GROUP BY ALL
