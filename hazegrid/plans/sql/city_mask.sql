SELECT city_id, row_idx, col_idx, min(feature_id) AS feature_id, count(*) AS n_features FROM ward_cells GROUP BY 1, 2, 3
