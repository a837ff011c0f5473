SELECT row_id, month, station_id, city_id, satellite_pm25,
       coalesce(sum(people) FILTER (pm25 - satellite_pm25 > 0.001), 0) AS people_worse_off,
       people_worse_off / nullif(sum(people) FILTER (pm25 IS NOT NULL), 0) AS share_worse_off
FROM sample_satellite_at_stations JOIN paired_cells USING (city_id, month)
WHERE satellite_pm25 IS NOT NULL
GROUP BY row_id, month, station_id, city_id, satellite_pm25
