SELECT city_id, count(*) AS n_cells,
       count(*) - count(people) AS n_nodata,
       (200000 * n_nodata + n_cells) // (2 * n_cells) / 1000 AS pct_nodata,
       count(*) FILTER (people NOT BETWEEN 0 AND 50000) AS n_out_of_range,
       (200000 * n_out_of_range + n_cells) // (2 * n_cells) / 1000 AS pct_out_of_range,
       min(people) FILTER (people BETWEEN 0 AND 50000) AS min_people,
       max(people) FILTER (people BETWEEN 0 AND 50000) AS max_people,
       coalesce(sum(people) FILTER (people BETWEEN 0 AND 50000), 0) AS total_population_sum
FROM present_population
GROUP BY city_id
