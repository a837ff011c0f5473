WITH cells AS (
    SELECT *, unnest(range(width))::INT AS col_idx
           FROM (SELECT *, unnest(range(height))::INT AS row_idx FROM common_grids)
), points AS (
    SELECT city_id, row_idx, col_idx, epsg, x0 + 100 * (col_idx + 0.5) AS x, y0 - 100 * (row_idx + 0.5) AS y FROM cells
)
SELECT * EXCLUDE epsg FROM ($degrees_from_utm)
