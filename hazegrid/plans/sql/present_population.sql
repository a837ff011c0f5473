-- Every cell of every population grid, with its count unless that is missing.
WITH every_cell AS (
    SELECT city_id, nodata, row_idx, unnest(range(width))::INT AS col_idx
    FROM (SELECT *, unnest(range(height))::INT AS row_idx FROM raster_grids WHERE layer = 'population')
)
SELECT city_id, row_idx, col_idx, if(isnan(people) OR people = nodata, NULL, people::DOUBLE) AS people
FROM every_cell LEFT JOIN population_cells USING (city_id, row_idx, col_idx)
