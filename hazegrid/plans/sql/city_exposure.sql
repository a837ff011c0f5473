SELECT city_id, month, coalesce(sum(people), 0) AS population,
       coalesce(sum(people) FILTER (pm25 IS NOT NULL), 0) AS covered_population,
       sum(pm25 * people) / nullif(covered_population, 0) AS exposure_pm25, avg(pm25) AS area_pm25
FROM paired_cells
GROUP BY city_id, month
