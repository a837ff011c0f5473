SELECT location_id, month, count(DISTINCT day)::INT AS days_reported, days_in_month,
       days_reported / days_in_month AS completeness, completeness < 0.5 AS below_threshold
FROM parse_readings
WHERE location_id IS NOT NULL AND date IS NOT NULL
GROUP BY location_id, month, days_in_month
