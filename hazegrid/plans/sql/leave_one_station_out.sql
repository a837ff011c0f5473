SELECT p.row_id, p.month, p.city_id, p.satellite_pm25, p.ground_pm25, count(o.row_id) AS n_train,
       if(n_train >= 3 AND max(o.satellite_pm25) - min(o.satellite_pm25) >= 1e-6,
          regr_intercept(o.ground_pm25, o.satellite_pm25) + regr_slope(o.ground_pm25,
              o.satellite_pm25) * p.satellite_pm25,
          NULL) AS predicted_pm25
FROM calibration_pairs p LEFT JOIN calibration_pairs o ON o.city_id = p.city_id AND o.row_id != p.row_id
GROUP BY 1, 2, 3, 4, 5
