WITH windows AS (
    SELECT city_id, floor(min(v)) AS row_start, ceil(max(v)) AS row_stop, floor(min(u)) AS col_start,
           ceil(max(u)) AS col_stop
    FROM source_positions
    WHERE layer = 'population' AND is_corner
    GROUP BY city_id
)
SELECT w.city_id, count(row_idx) AS n_cells, coalesce(sum(people), 0) AS footprint_total
FROM windows w LEFT JOIN validate_population p
  ON p.city_id = w.city_id AND row_idx >= row_start AND row_idx < row_stop AND col_idx >= col_start
      AND col_idx < col_stop
GROUP BY w.city_id
