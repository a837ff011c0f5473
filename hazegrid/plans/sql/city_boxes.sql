SELECT city_id, epsg, min(lon) AS lon_min, min(lat) AS lat_min, max(lon) AS lon_max, max(lat) AS lat_max
FROM reproject_boundaries
GROUP BY city_id, epsg
