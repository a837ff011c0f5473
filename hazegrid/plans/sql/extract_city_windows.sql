WITH points AS (
    SELECT city_id, epsg, x0 + 100 * width * unnest([0, 0, 1, 1]) AS x, y0 - 100 * height * unnest([0, 1, 0, 1]) AS y
    FROM common_grids
), boxes AS (
    SELECT city_id, min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
    FROM ($degrees_from_utm)
    GROUP BY city_id
)
SELECT city_id, layer, month, row_idx, col_idx, value
FROM boxes JOIN national_cells
  ON row_idx >= floor((90 - north) * per_degree) AND row_idx < ceil((90 - south) * per_degree)
 AND col_idx >= floor((west + 180) * per_degree) AND col_idx < ceil((east + 180) * per_degree)
