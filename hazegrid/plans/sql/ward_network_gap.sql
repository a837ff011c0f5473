WITH stays AS (
    SELECT feature_id, date_trunc('month', date)::DATE AS month, avg(value) AS mean_pm25,
           count(DISTINCT date::DATE) / day(last_day(min(date))) >= 0.5 AS reliable
    FROM usable_readings JOIN assign_readings_to_wards USING (row_id, location_id)
    GROUP BY 1, 2, location_id
), ground AS (
    SELECT feature_id, month, count(*) AS n_locations, count(*) FILTER (reliable) AS n_reliable,
           avg(mean_pm25) FILTER (reliable) AS ground_pm25
    FROM stays GROUP BY feature_id, month
)
SELECT feature_id, month, city_id, ward_name, population, exposure_pm25, coalesce(n_locations, 0) AS n_locations,
       coalesce(n_reliable, 0) AS n_reliable, ground_pm25, exposure_pm25 - ground_pm25 AS gap
FROM ward_exposure LEFT JOIN ground USING (feature_id, month)
