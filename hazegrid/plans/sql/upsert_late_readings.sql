WITH loaded AS (
    SELECT u.*, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS load
    FROM usable_readings u JOIN readings USING (row_id)
)
SELECT location_id, date_trunc('month', date)::DATE AS month, avg(value) AS mean_pm25, count(*) AS n_readings,
       count(DISTINCT date::DATE)::INT AS days_reported, 2 * days_reported >= day(last_day(min(date))) AS reliable,
       min(load) AS first_load, max(load) AS last_load, count(DISTINCT load) AS n_loads
FROM loaded
GROUP BY 1, 2
