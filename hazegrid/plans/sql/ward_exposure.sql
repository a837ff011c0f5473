WITH wards AS (
    SELECT feature_id, city_id, ward_name
    FROM boundaries SEMI JOIN reproject_boundaries USING (feature_id) SEMI JOIN clipped_grids USING (city_id)
)
SELECT feature_id, month, city_id, ward_name, count(row_idx) AS n_cells, coalesce(sum(people), 0) AS population,
       coalesce(sum(people) FILTER (pm25 IS NOT NULL), 0) AS covered_population,
       sum(pm25 * people) / nullif(covered_population, 0) AS exposure_pm25, max(pm25) AS max_pm25
FROM wards JOIN satellite_months USING (city_id)
LEFT JOIN ward_cells USING (city_id, feature_id) LEFT JOIN paired_cells USING (city_id, month, row_idx, col_idx)
GROUP BY feature_id, month, city_id, ward_name
