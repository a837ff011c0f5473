SELECT v.row_id, v.station_id, v.city_id, latitude, longitude, epsg, x AS station_x, y AS station_y,
       NOT _flag_duplicate_station AS usable
FROM validate_stations v JOIN project_stations USING (row_id)
WHERE NOT _flag_out_of_bbox
