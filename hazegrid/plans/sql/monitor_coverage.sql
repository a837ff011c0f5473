WITH distances AS (
    SELECT c.city_id, people, count(row_id) AS n_monitors, min(sqrt((c.x - s.x) ** 2 + (c.y - s.y) ** 2)) AS distance
    FROM clipped_cells c JOIN align_population USING (city_id, row_idx, col_idx)
    LEFT JOIN stations_on_grids s ON s.city_id = c.city_id AND in_box
    GROUP BY c.city_id, c.row_idx, c.col_idx, people
)
SELECT city_id, n_monitors, coalesce(sum(people), 0) AS population,
       coalesce(sum(people) FILTER (distance <= 1000), 0) AS population_within_1km,
       sum(people * distance) / nullif(population, 0) AS mean_distance_m
FROM distances
GROUP BY city_id, n_monitors
