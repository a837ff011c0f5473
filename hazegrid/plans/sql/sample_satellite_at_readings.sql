WITH assigned AS (
    SELECT row_id, location_id, date_trunc('month', date)::DATE AS month, value, longitude AS lon, latitude AS lat,
           (SELECT min(city_id) FROM city_boxes
            WHERE longitude BETWEEN lon_min AND lon_max AND latitude BETWEEN lat_min AND lat_max) AS city_id
    FROM usable_readings
), points AS (FROM assigned LEFT JOIN clipped_grids USING (city_id))
SELECT row_id, location_id, month, value, city_id, pm25 AS satellite_pm25
FROM (SELECT *, round_even((y0 - y) / 100, 0) AS row_idx, round_even((x - x0) / 100, 0) AS col_idx
    FROM ($utm_from_degrees))
LEFT JOIN align_satellite USING (city_id, month, row_idx, col_idx)
