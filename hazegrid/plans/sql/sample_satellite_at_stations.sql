SELECT row_id, month, station_id, city_id, pm25 AS satellite_pm25
FROM stations_on_grids JOIN satellite_months USING (city_id) LEFT JOIN align_satellite
    USING (city_id, month, row_idx, col_idx)
