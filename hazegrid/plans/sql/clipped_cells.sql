-- The cells of the clipped grids, with their indices in the common grid as well.
SELECT city_id, row_idx - row_start AS row_idx, col_idx - col_start AS col_idx,
       c.row_idx AS common_row, c.col_idx AS common_col, x, y, lon, lat
FROM common_grid_cells c JOIN clipped_grids USING (city_id)
WHERE c.row_idx BETWEEN row_start AND row_start + height - 1 AND c.col_idx BETWEEN col_start AND col_start + width - 1
