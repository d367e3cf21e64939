SELECT key_column, member_key AS missing_key, count(*) AS facts
FROM $fact_keys
ANTI JOIN $members USING (key_column, member_key)
GROUP BY ALL
