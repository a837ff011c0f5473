WITH points AS (
    SELECT row_id, epsg, x0, y0, width, height, latitude AS lon, longitude AS lat
    FROM stations_on_grids
    WHERE abs(longitude) <= 90 AND abs(latitude) <= 180
), fitting_when_swapped AS (
    SELECT row_id
    FROM ($utm_from_degrees)
    WHERE round_even((x - x0) / 100, 0) BETWEEN 0 AND width - 1 AND round_even((y0 - y) / 100, 0) BETWEEN 0
        AND height - 1
)
SELECT row_id, s.station_id, s.city_id, latitude, longitude,
       CASE WHEN s.row_idx IS NULL AND row_id IN (FROM fitting_when_swapped) THEN 'coordinates swapped'
            WHEN s.row_idx IS NULL THEN 'off the grid'
            WHEN n_features IS NULL THEN 'outside the boundary'
            WHEN s.city_id NOT IN (SELECT city_id FROM raster_grids WHERE layer = 'population')
                THEN 'no population raster'
            ELSE 'no valid population cell' END AS reason
FROM stations_on_grids s LEFT JOIN city_mask USING (city_id, row_idx, col_idx)
JOIN sample_population_at_stations USING (row_id)
WHERE population_at_station IS NULL
