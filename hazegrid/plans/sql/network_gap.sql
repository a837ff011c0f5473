SELECT city_id, month, exposure_pm25, count(row_id) AS n_stations, avg(ground_pm25) AS network_pm25,
       exposure_pm25 - network_pm25 AS gap, 100 * gap / nullif(exposure_pm25, 0) AS gap_pct,
       exposure_pm25 - avg(satellite_pm25) AS siting_gap
FROM city_exposure LEFT JOIN reliable_station_months USING (city_id, month)
GROUP BY city_id, month, exposure_pm25
