SELECT year_choice, coalesce(sum(notifications), 0)::BIGINT AS notifications,
    coalesce(sum(is_confirmed), 0)::BIGINT AS confirmed, coalesce(sum(is_death), 0)::BIGINT AS deaths
FROM $calendar_choices
LEFT JOIN $facts_by_choice USING (year_choice)
GROUP BY ALL
