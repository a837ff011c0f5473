WITH windows AS (
    SELECT city_id, g.epsg, x0, y0,
           greatest(0, floor((y0 - max(y)) / 100))::INT AS row_start,
           least(height, ceil((y0 - min(y)) / 100))::INT AS row_stop,
           greatest(0, floor((min(x) - x0) / 100))::INT AS col_start,
           least(width, ceil((max(x) - x0) / 100))::INT AS col_stop
    FROM common_grids g JOIN reproject_boundaries USING (city_id)
    GROUP BY city_id, g.epsg, x0, y0, width, height
)
SELECT city_id, epsg, row_start, col_start, col_stop - col_start AS width, row_stop - row_start AS height,
       x0 + 100 * col_start AS x0, y0 - 100 * row_start AS y0
FROM windows
WHERE row_start < row_stop AND col_start < col_stop
