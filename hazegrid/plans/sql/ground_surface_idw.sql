WITH reach AS (
    SELECT c.city_id, month, c.row_idx, c.col_idx, mean_pm25, sqrt((c.x - s.x) ** 2 + (c.y - s.y) ** 2) AS distance
    FROM clipped_cells c JOIN city_mask USING (city_id, row_idx, col_idx)
    JOIN stations_on_grids s ON s.city_id = c.city_id AND in_box
    JOIN monthly_station_means ON location_id = station_id AND reliable
)
SELECT city_id, month, row_idx, col_idx, count(*) AS n_stations,
       sum(mean_pm25 / greatest(1, distance) ** 2) / sum(1 / greatest(1, distance) ** 2) AS pm25
FROM reach
WHERE distance <= 5000
GROUP BY city_id, month, row_idx, col_idx
