SELECT row_id, t.month, s.city_id, s.station_id, satellite_pm25, station_name, city, state, s.latitude, s.longitude,
       station_type, population_at_station, mean_pm25 AS ground_pm25, days_reported, m.latitude AS latitude_openaq,
       m.longitude AS longitude_openaq, days_in_month, completeness, reliable
FROM sample_satellite_at_stations t JOIN usable_stations s USING (row_id) JOIN sample_population_at_stations
    USING (row_id)
LEFT JOIN monthly_station_means m ON location_id = s.station_id AND m.month = t.month
