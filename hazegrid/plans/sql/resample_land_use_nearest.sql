SELECT p.city_id, p.row_idx, col_idx,
       if(u >= 0 AND u < p.width AND v >= 0 AND v < p.height, nullif(classes[floor(u)::BIGINT + 1], nodata), NULL)::INT
           AS land_class
FROM source_positions p JOIN raster_grids USING (city_id, layer)
LEFT JOIN land_use_strips s ON s.city_id = p.city_id AND s.row_idx = floor(v)
WHERE layer = 'land_use' AND NOT is_corner
