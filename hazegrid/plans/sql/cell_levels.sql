-- Each cell's mean over the months, with the stations on it and its city's people-weighted target.
WITH levels AS (
    SELECT city_id, row_idx, col_idx, people, avg(pm25) AS level_pm25
           FROM paired_cells WHERE pm25 IS NOT NULL GROUP BY ALL
)
SELECT levels.*, coalesce(n_sites, 0) AS n_sites,
       sum(level_pm25 * people) OVER city / nullif(sum(people) OVER city, 0) AS target_pm25
FROM levels
LEFT JOIN (SELECT city_id, row_idx, col_idx, count(*) AS n_sites FROM stations_on_grids GROUP BY ALL)
    USING (city_id, row_idx, col_idx)
WINDOW city AS (PARTITION BY city_id)
