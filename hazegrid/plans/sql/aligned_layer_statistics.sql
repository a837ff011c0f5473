SELECT city_id, month, count(*) AS n_cells, count(pm25) AS n_valid,
       min(pm25) AS min_pm25, avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM align_satellite
GROUP BY city_id, month
