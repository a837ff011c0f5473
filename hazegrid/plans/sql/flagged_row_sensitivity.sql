WITH lenient AS (
    SELECT *, date_trunc('month', date)::DATE AS month, NOT (_flag_out_of_range OR _flag_duplicate) AS unflagged
    FROM validate_readings
    WHERE NOT _flag_out_of_bbox AND location_id IS NOT NULL AND value IS NOT NULL AND date IS NOT NULL
)
SELECT location_id, month,
       count(*) AS n_lenient, avg(value) AS mean_lenient,
       2 * count(DISTINCT date::DATE) >= day(last_day(month)) AS reliable_lenient,
       count(*) FILTER (unflagged) AS n_strict, avg(value) FILTER (unflagged) AS mean_strict,
       2 * count(DISTINCT date::DATE) FILTER (unflagged) >= day(last_day(month)) AS reliable_strict
FROM lenient
GROUP BY location_id, month
