WITH days AS (SELECT DISTINCT location_id, date::DATE AS day FROM usable_readings)
SELECT location_id, day + 1 AS first_day, lead(day) OVER (PARTITION BY location_id ORDER BY day) - 1 AS last_day,
       (last_day - day)::INT AS n_days
FROM days
QUALIFY n_days > 0
