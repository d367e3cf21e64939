WITH sorted AS (
    SELECT municipality, count(*) AS records, list(delay ORDER BY delay) AS delays
    FROM $delayed_records
    WHERE delay >= 0
    GROUP BY ALL
)
SELECT municipality, records, delays[(records * 50 + 99) // 100] AS p50_days,
    delays[(records * 90 + 99) // 100] AS p90_days, delays[(records * 99 + 99) // 100] AS p99_days,
    delays[-1] AS max_days
FROM sorted
