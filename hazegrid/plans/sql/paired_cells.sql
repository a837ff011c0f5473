FROM align_satellite LEFT JOIN align_population USING (city_id, row_idx, col_idx)
