WITH ground AS (
    SELECT city_id, reliable FROM usable_stations JOIN monthly_station_means ON location_id = station_id
), counted AS (
    SELECT c.city_id, g.epsg, g.width, g.height, c.width AS clipped_width, c.height AS clipped_height,
           (SELECT count(*) FROM satellite_months WHERE city_id = c.city_id) AS n_months,
           (SELECT coalesce(sum(people), 0) FROM validate_population WHERE city_id = c.city_id) AS population_before,
           (SELECT coalesce(sum(people), 0) FROM align_population WHERE city_id = c.city_id) AS population_after,
           (SELECT count(*) FROM usable_stations WHERE city_id = c.city_id) AS n_stations,
           (SELECT count(*) FROM sample_population_at_stations
            WHERE city_id = c.city_id AND population_at_station IS NULL) AS n_without_pixel,
           (SELECT count(*) FROM ground WHERE city_id = c.city_id) AS ground_months,
           (SELECT count(*) FROM ground WHERE city_id = c.city_id AND reliable) AS reliable_months,
           (SELECT count(*) FROM aligned_station_months WHERE city_id = c.city_id) AS n_rows,
           (SELECT count(ground_pm25) FROM aligned_station_months WHERE city_id = c.city_id) AS n_matched
    FROM clipped_grids c JOIN common_grids g USING (city_id)
)
SELECT *, 2 * n_matched < n_rows AS low_match FROM counted
