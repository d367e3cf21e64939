SELECT municipio AS municipality, count(*) AS notifications
FROM raw_notifications
WHERE municipio IS NOT NULL
GROUP BY municipio
QUALIFY notifications * 100 >= sum(notifications) OVER ()
