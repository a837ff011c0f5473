-- Where the centres and the four outer corners of each common grid lie in the city's stored rasters, in their cells.
WITH corners AS (
    WITH points AS (
        SELECT city_id, epsg, x0 + 100 * width * unnest([0, 0, 1, 1]) AS x,
               y0 - 100 * height * unnest([0, 1, 0, 1]) AS y
        FROM common_grids
    )
    $degrees_from_utm
), points AS (
    FROM (SELECT city_id, row_idx, col_idx, lon, lat FROM common_grid_cells UNION ALL SELECT city_id, NULL, NULL, lon,
        lat FROM corners)
    JOIN raster_georeferences USING (city_id)
    WHERE layer != 'satellite'
)
SELECT city_id, layer, row_idx, col_idx, row_idx IS NULL AS is_corner, width, height,
       epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760 AS is_utm,
       (CASE WHEN epsg = 4326 THEN lon WHEN is_utm THEN x END - x0) / dx AS u,
       (CASE WHEN epsg = 4326 THEN lat WHEN is_utm THEN y END - y0) / dy AS v
FROM ($utm_from_degrees)
