SELECT c.city_id, month, c.row_idx, c.col_idx, if(n_features > 0, pm25, NULL) AS pm25
FROM clipped_cells c LEFT JOIN city_mask USING (city_id, row_idx, col_idx)
JOIN resample_satellite_bilinear r ON r.city_id = c.city_id AND r.row_idx = common_row AND r.col_idx = common_col
