SELECT row_id, station_id, s.city_id, s.row_idx, s.col_idx, rounded.people AS population_at_station,
       holding.people AS population_in_cell
FROM stations_on_grids s LEFT JOIN align_population rounded USING (city_id, row_idx, col_idx)
LEFT JOIN align_population holding ON holding.city_id = s.city_id AND holding.row_idx = floor(v)
    AND holding.col_idx = floor(u)
