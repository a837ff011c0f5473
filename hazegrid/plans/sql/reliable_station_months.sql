SELECT s.*, mean_pm25 AS ground_pm25
FROM sample_satellite_at_stations s JOIN monthly_station_means m ON location_id = station_id AND m.month = s.month
    AND reliable
