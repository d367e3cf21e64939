SELECT coalesce(flat.age_band, 'dropped') AS flat_band, lenient_band, cleaned.age_band AS strict_band,
    count(*) AS notifications, sum(cleaned.is_death)::BIGINT AS deaths
FROM $flat_records AS flat
JOIN $cleaned_records AS cleaned USING (record_id)
GROUP BY ALL
