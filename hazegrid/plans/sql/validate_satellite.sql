SELECT city_id, month, lat, lon, if(pm25 BETWEEN 0 AND 1000, pm25, NULL) AS pm25 FROM satellite_cells
