WITH source_cells AS (FROM satellite_source_cells), points AS (
    SELECT c.city_id, month, row_idx, col_idx, (c.city_id, month) AS raster, (lon - x0) / dx AS u, (lat - y0) / dy AS v
    FROM common_grid_cells c JOIN satellite_months USING (city_id)
    LEFT JOIN raster_georeferences r ON r.city_id = c.city_id AND layer = 'satellite'
)
SELECT city_id, month, row_idx, col_idx, value AS pm25 FROM ($bilinear_values)
