-- The usable stations of aligned cities, in their city's zone, with their rounded cell.
WITH points AS (
    SELECT *, if(abs(longitude) <= 180, longitude, NULL) AS lon, if(abs(latitude) <= 90, latitude, NULL) AS lat
    FROM usable_stations JOIN clipped_grids USING (city_id)
)
SELECT *, (x - x0) / 100 AS u, (y0 - y) / 100 AS v,
       round_even(u, 0) BETWEEN 0 AND width - 1 AND round_even(v, 0) BETWEEN 0 AND height - 1 AS on_grid,
       if(on_grid, round_even(v, 0), NULL)::INT AS row_idx, if(on_grid, round_even(u, 0), NULL)::INT AS col_idx,
       latitude BETWEEN 6 AND 37.5 AND longitude BETWEEN 68 AND 97.5 AS in_box
FROM ($utm_from_degrees)
