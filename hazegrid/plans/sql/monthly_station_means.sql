SELECT location_id, date_trunc('month', date)::DATE AS month, avg(value) AS mean_pm25,
       count(DISTINCT date::DATE)::INT AS days_reported, arg_min(latitude, row_id) AS latitude,
       arg_min(longitude, row_id) AS longitude, day(last_day(min(date)))::INT AS days_in_month,
       days_reported / days_in_month AS completeness, completeness >= 0.5 AS reliable
FROM usable_readings
GROUP BY 1, 2
