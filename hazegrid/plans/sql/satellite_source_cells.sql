SELECT (city_id, month) AS raster, dense_rank() OVER (PARTITION BY city_id ORDER BY lat DESC) - 1 AS source_row,
       dense_rank() OVER (PARTITION BY city_id ORDER BY lon) - 1 AS source_col, pm25 AS source_value
FROM validate_satellite
