WITH months AS (
    SELECT municipality, date_trunc('month', cal_date) AS month, sum(notifications)::BIGINT AS total
    FROM $located_facts
    GROUP BY ALL
)
SELECT strftime(now.month, '%Y-%m') AS year_month, now.municipality, now.total AS notifications,
    coalesce(month_ago.total, 0) AS previous_month, coalesce(year_ago.total, 0) AS previous_year,
    (now.total - previous_month) / nullif(previous_month, 0) AS growth,
    rank() OVER (PARTITION BY now.month ORDER BY now.total DESC)::INT AS place
FROM months AS now
LEFT JOIN months AS month_ago
    ON month_ago.municipality = now.municipality AND month_ago.month = now.month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.municipality = now.municipality AND year_ago.month = now.month - INTERVAL 1 YEAR
