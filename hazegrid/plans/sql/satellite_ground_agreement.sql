SELECT city_id, count(*) AS n_pairs, count(DISTINCT row_id) AS n_stations, avg(satellite_pm25 - ground_pm25) AS bias,
       avg(abs(satellite_pm25 - ground_pm25)) AS mae, sqrt(avg((satellite_pm25 - ground_pm25) ** 2)) AS rmse,
       if(n_pairs >= 3 AND least(max(satellite_pm25) - min(satellite_pm25),
           max(ground_pm25) - min(ground_pm25)) >= 1e-6,
          corr(satellite_pm25, ground_pm25), NULL) AS correlation
FROM calibration_pairs
GROUP BY city_id
