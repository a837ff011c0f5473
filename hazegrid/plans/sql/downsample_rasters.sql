WITH coarse AS (
    WITH points AS (
        SELECT city_id, epsg, unnest([lon_min, lon_max]) AS lon, unnest([lat_min, lat_max]) AS lat FROM city_boxes
    )
    SELECT city_id, epsg, arg_min(x, lat) - 2000 AS west, arg_max(y, lat) + 2000 AS north,
           ceil((arg_max(x, lat) + 2000 - west) / 1000)::INT AS n_cols,
           ceil((north - arg_min(y, lat) + 2000) / 1000)::INT AS n_rows
    FROM ($utm_from_degrees) GROUP BY city_id, epsg
), spots AS (
    WITH offsets AS (
        SELECT *, unnest(range(n_cols)) + 0.5 AS across FROM (SELECT *, unnest(range(n_rows)) + 0.5 AS down FROM coarse)
        UNION ALL
        SELECT *, n_rows * unnest([0, 0, 1, 1]), n_cols * unnest([0, 1, 0, 1]) FROM coarse
    ), points AS (SELECT *, west + 1000 * across AS x, north - 1000 * down AS y FROM offsets)
    SELECT city_id, n_rows, n_cols, down, across, lon, lat, down = floor(down) AS is_corner FROM ($degrees_from_utm)
), layers AS (
    SELECT city_id, 'satellite' AS layer, month FROM satellite_months
    UNION ALL
    SELECT city_id, layer, NULL FROM raster_grids WHERE layer = 'population'
), sources AS (
    SELECT raster[1] AS city_id, 'satellite' AS layer, raster[2] AS month, source_row, source_col, source_value
    FROM satellite_source_cells
    UNION ALL
    SELECT city_id, 'population', NULL, row_idx, col_idx, people FROM validate_population
), positions AS (
    WITH points AS (FROM spots JOIN layers USING (city_id) LEFT JOIN raster_georeferences USING (city_id, layer))
    SELECT *, epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760 AS is_utm,
           (CASE WHEN epsg = 4326 THEN lon WHEN is_utm THEN x END - x0) / dx AS u,
           (CASE WHEN epsg = 4326 THEN lat WHEN is_utm THEN y END - y0) / dy AS v
    FROM ($utm_from_degrees)
), centres AS (
    SELECT *, min(u) OVER whole AS u0, max(u) OVER whole AS u1, min(v) OVER whole AS v0, max(v) OVER whole AS v1
    FROM positions WINDOW whole AS (PARTITION BY city_id, layer) QUALIFY NOT is_corner
), weighted AS (
    SELECT c.*, source_row, source_col, source_value,
           greatest(0, 1 - abs(source_col + 0.5 - u) / greatest(1, (u1 - u0) / n_cols))
           * greatest(0, 1 - abs(source_row + 0.5 - v) / greatest(1, (v1 - v0) / n_rows)) AS weight
    FROM centres c LEFT JOIN sources s
      ON s.city_id = c.city_id AND s.layer = c.layer AND s.month IS NOT DISTINCT FROM c.month
     AND source_value IS NOT NULL
), means AS (
    SELECT city_id, layer, month, floor(down)::INT AS row_idx, floor(across)::INT AS col_idx,
           if(bool_or(source_row = floor(v) AND source_col = floor(u)), sum(weight * source_value) / sum(weight), NULL)
               AS mean,
           sum(source_value) FILTER (source_row >= floor(v0) AND source_row < ceil(v1)
                                     AND source_col >= floor(u0) AND source_col < ceil(u1)) AS under_grid
    FROM weighted GROUP BY ALL
)
SELECT city_id, layer, month, row_idx, col_idx,
       mean * if(layer = 'population' AND under_grid > 0 AND total > 0, under_grid / total, 1) AS value
FROM (SELECT *, sum(mean) OVER (PARTITION BY city_id, layer) AS total FROM means)
