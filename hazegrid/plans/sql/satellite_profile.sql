SELECT city_id, count(*) AS n_cells,
       count(*) FILTER (pm25 IS NULL OR isnan(pm25)) AS n_nan,
       (200000 * n_nan + n_cells) // (2 * n_cells) / 1000 AS pct_nan,
       count(*) FILTER (NOT isnan(pm25) AND pm25 NOT BETWEEN 0 AND 1000) AS n_out_of_range,
       (200000 * n_out_of_range + n_cells) // (2 * n_cells) / 1000 AS pct_out_of_range,
       min(pm25) FILTER (pm25 BETWEEN 0 AND 1000) AS min_pm25,
       max(pm25) FILTER (pm25 BETWEEN 0 AND 1000) AS max_pm25,
       avg(pm25) FILTER (pm25 BETWEEN 0 AND 1000) AS mean_pm25,
       min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS n_months
FROM satellite_cells
GROUP BY city_id
