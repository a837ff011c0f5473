SELECT c.city_id, c.row_idx, c.col_idx, if(n_features > 0, people, NULL) AS people
FROM clipped_cells c LEFT JOIN city_mask USING (city_id, row_idx, col_idx)
JOIN resample_population_preserving_total r ON r.city_id = c.city_id AND r.row_idx = common_row
    AND r.col_idx = common_col
