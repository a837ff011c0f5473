WITH cells AS (
    SELECT *, unnest(range(width))::INT AS col_idx
    FROM (SELECT *, unnest(range(height))::INT AS row_idx FROM default_target_grids WHERE layer = 'satellite')
), centres AS (
    WITH points AS (
        SELECT city_id, layer, row_idx, col_idx, epsg, x0 + cell_size * (col_idx + 0.5) AS x,
               y0 - cell_size * (row_idx + 0.5) AS y
        FROM cells
    )
    $degrees_from_utm
), source_cells AS (FROM satellite_source_cells), points AS (
    SELECT city_id, month, row_idx, col_idx, (city_id, month) AS raster, (lon - x0) / dx AS u, (lat - y0) / dy AS v
    FROM centres JOIN satellite_months USING (city_id) JOIN raster_georeferences USING (city_id, layer)
)
SELECT city_id, month, row_idx, col_idx, value AS pm25 FROM ($bilinear_values)
