-- Adds the interpolated value to points with a raster and a fractional position u, v in it, reading source_cells.
SELECT * EXCLUDE (source_row, source_col, source_value, weight),
       if(bool_or(source_row = floor(v) AND source_col = floor(u) AND source_value IS NOT NULL),
          sum(weight * source_value) / sum(weight) FILTER (source_value IS NOT NULL), NULL) AS value
FROM (SELECT *, (1 - abs(u - 0.5 - source_col)) * (1 - abs(v - 0.5 - source_row)) AS weight
      FROM (SELECT *, floor(v - 0.5) + unnest([0, 0, 1, 1]) AS source_row,
          floor(u - 0.5) + unnest([0, 1, 0, 1]) AS source_col
            FROM points)
      LEFT JOIN source_cells USING (raster, source_row, source_col))
GROUP BY ALL
