SELECT dimension_name, member_key, count(is_death) AS facts, count(*) FILTER (is_death = 1) AS deaths,
    count(is_death) / (SELECT nullif(count(*), 0) FROM fact_notification) AS fact_share
FROM $members
LEFT JOIN $fact_keys USING (key_column, member_key)
GROUP BY dimension_name, member_key
