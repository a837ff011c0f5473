WITH network AS (
    SELECT row_id, station_id, city_id, month, mean_pm25
    FROM usable_stations JOIN monthly_station_means ON location_id = station_id AND reliable
), months AS (
    SELECT s.row_id, s.station_id, city_id, avg(o.mean_pm25) AS with_it,
           avg(o.mean_pm25) FILTER (o.row_id != s.row_id) AS without_it
    FROM network s JOIN network o USING (city_id, month)
    GROUP BY s.row_id, s.station_id, city_id, month
    HAVING count(*) > 1
)
SELECT row_id, station_id, city_id, count(*) AS n_months, avg(with_it) AS network_pm25, avg(without_it) AS without_pm25,
       100 * (1 - without_pm25 / nullif(network_pm25, 0)) AS apparent_reduction_pct
FROM months
GROUP BY row_id, station_id, city_id
