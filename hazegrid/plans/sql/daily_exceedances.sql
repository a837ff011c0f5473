WITH days AS (
    SELECT location_id, date_trunc('month', date)::DATE AS month, date::DATE AS day, avg(value) AS day_mean,
           round(day_mean, 9) > 60 AS exceeded
    FROM usable_readings
    GROUP BY 1, 2, 3
), runs AS (
    SELECT *, count(*) OVER (PARTITION BY location_id, month, exceeded, run) AS run_length
    FROM (SELECT *, day - row_number() OVER (PARTITION BY location_id, exceeded ORDER BY day)::INT AS run FROM days)
)
SELECT location_id, month, count(*)::INT AS days_reported, count(*) FILTER (exceeded)::INT AS days_exceeded,
       max(if(exceeded, run_length, 0))::INT AS longest_run, max(day_mean) AS worst_day_pm25
FROM runs
GROUP BY location_id, month
