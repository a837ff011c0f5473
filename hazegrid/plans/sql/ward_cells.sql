-- The cells of each feature: a ray to the east from the centre crosses one of its polygons an odd number of times.
WITH edges AS (
    SELECT city_id, feature_id, polygon_idx, x AS x1, y AS y1, lead(x) OVER ring AS x2, lead(y) OVER ring AS y2
    FROM reproject_boundaries
    WINDOW ring AS (PARTITION BY feature_id, polygon_idx, ring_idx ORDER BY vertex_idx)
)
SELECT DISTINCT city_id, feature_id, row_idx, col_idx
FROM clipped_cells JOIN edges USING (city_id)
WHERE (y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)
GROUP BY city_id, feature_id, polygon_idx, row_idx, col_idx
HAVING count(*) % 2 = 1
