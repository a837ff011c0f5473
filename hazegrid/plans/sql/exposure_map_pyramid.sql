WITH levels AS (
    SELECT city_id, unnest(range(1, greatest(1, ceil(log2(greatest(width, height))))::INT + 1))::INT AS zoom_out
    FROM clipped_grids
)
SELECT city_id, month, zoom_out, row_idx >> zoom_out AS row_idx, col_idx >> zoom_out AS col_idx,
       count(pm25) AS n_valid, max(pm25) AS max_pm25, coalesce(sum(people), 0) AS population,
       coalesce(sum(people) FILTER (pm25 IS NOT NULL), 0) AS covered_population,
       sum(pm25 * people) / nullif(covered_population, 0) AS exposure_pm25, avg(pm25) AS area_pm25
FROM paired_cells JOIN levels USING (city_id)
GROUP BY 1, 2, 3, 4, 5
