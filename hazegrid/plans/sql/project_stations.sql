WITH points AS (
    SELECT row_id, longitude AS lon, latitude AS lat,
           (if(latitude >= 0, 32600, 32700) + least(60, floor((longitude + 180) / 6) + 1))::INT AS epsg
    FROM validate_stations
    WHERE latitude BETWEEN -80 AND 84 AND longitude BETWEEN -180 AND 180
)
SELECT row_id, station_id, epsg, x, y
FROM validate_stations LEFT JOIN ($utm_from_degrees) USING (row_id)
