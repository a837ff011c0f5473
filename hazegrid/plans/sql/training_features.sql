-- The training table without its folds, whose assignment is free.
WITH weather AS (
    SELECT city_id, date_trunc('month', day)::DATE AS month, avg(temperature_c) AS temperature_c,
           avg(humidity_pct) AS humidity_pct, avg(wind_ms) AS wind_ms
    FROM (SELECT DISTINCT * FROM weather_days)
    GROUP BY 1, 2
), land AS (
    SELECT row_id, land_class
    FROM stations_on_grids s JOIN resample_land_use_nearest l
      ON l.city_id = s.city_id AND l.row_idx = s.row_idx + row_start AND l.col_idx = s.col_idx + col_start
)
SELECT row_id, month, station_id, city_id, station_type, population_at_station, satellite_pm25, temperature_c,
       humidity_pct, wind_ms, land_class, ground_pm25
FROM aligned_station_months LEFT JOIN weather USING (city_id, month) LEFT JOIN land USING (row_id)
WHERE reliable AND satellite_pm25 IS NOT NULL
