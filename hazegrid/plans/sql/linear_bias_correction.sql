WITH fitted AS (
    SELECT city_id, regr_slope(ground_pm25, satellite_pm25) AS slope,
           regr_intercept(ground_pm25, satellite_pm25) AS intercept
    FROM calibration_pairs
    GROUP BY city_id
    HAVING count(*) >= 3 AND max(satellite_pm25) - min(satellite_pm25) >= 1e-6
)
SELECT city_id, count(*) AS n_pairs, slope, intercept,
       sqrt(avg((intercept + slope * satellite_pm25 - ground_pm25) ** 2)) AS rmse
FROM calibration_pairs LEFT JOIN fitted USING (city_id)
GROUP BY city_id, slope, intercept
