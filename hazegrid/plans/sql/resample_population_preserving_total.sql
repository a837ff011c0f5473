WITH source_cells AS (
    SELECT city_id AS raster, row_idx AS source_row, col_idx AS source_col, people AS source_value
           FROM validate_population
), points AS (
    SELECT city_id, row_idx, col_idx, city_id AS raster, u, v FROM source_positions WHERE layer = 'population'
           AND NOT is_corner
)
SELECT city_id, row_idx, col_idx, value * if(footprint_total > 0 AND total > 0, footprint_total / total, 1) AS people
FROM (SELECT *, sum(value) OVER (PARTITION BY city_id) AS total FROM ($bilinear_values))
JOIN footprint_population USING (city_id)
