WITH sums AS (
    SELECT municipality, week_start, sum(notifications)::BIGINT AS total FROM $located_facts GROUP BY ALL
),
high AS (
    SELECT * FROM sums AS now
    WHERE total >= 5 AND total > 1.5 * (
        SELECT coalesce(sum(total), 0) / 4 FROM sums
        WHERE municipality = now.municipality AND week_start BETWEEN now.week_start - 28 AND now.week_start - 7
    )
),
starts AS (
    SELECT municipality, week_start AS start_week FROM high
    EXCEPT
    SELECT municipality, week_start + 7 FROM high
)
SELECT high.municipality, start_week, count(*)::INT AS weeks, sum(total)::BIGINT AS notifications,
    first(week_start ORDER BY total DESC, week_start) AS peak_week
FROM high ASOF JOIN starts ON high.municipality = starts.municipality AND week_start >= start_week
GROUP BY ALL
