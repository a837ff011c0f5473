SELECT row_id, station_id, station_name, city, state, latitude, longitude, station_type, city_id,
       NOT (_flag_out_of_bbox OR _flag_duplicate_location) AS strictly_clean
FROM validate_stations
WHERE NOT (_flag_missing_coords OR _flag_duplicate_station)
