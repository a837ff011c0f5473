SELECT city_id, count(*) AS n_months, avg(exposure_pm25) AS mean_exposure, avg(gap) AS mean_gap,
       avg(siting_gap) AS mean_siting_gap, row_number() OVER (ORDER BY round(avg(siting_gap), 6) DESC, city_id)
           AS city_rank
FROM network_gap
WHERE siting_gap IS NOT NULL
GROUP BY city_id
