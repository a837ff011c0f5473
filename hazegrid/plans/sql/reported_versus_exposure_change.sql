WITH ends AS (
    SELECT city_id, min(month) AS first_month, max(month) AS last_month,
           100 * (1 - arg_max(network_pm25, month) / arg_min(network_pm25, month)) AS reported_reduction_pct,
           100 * (1 - arg_max(exposure_pm25, month) / arg_min(exposure_pm25, month)) AS exposure_reduction_pct
    FROM network_gap
    WHERE network_pm25 > 0 AND exposure_pm25 > 0
    GROUP BY city_id
    HAVING count(*) > 1
), steady AS (
    SELECT a.city_id, a.month AS first_month, b.month AS last_month, a.ground_pm25 AS at_first, b.ground_pm25 AS at_last
    FROM reliable_station_months a JOIN reliable_station_months b USING (row_id)
)
SELECT ends.*, count(at_first) AS n_steady, 100 * (1 - avg(at_last) / nullif(avg(at_first), 0)) AS steady_reduction_pct
FROM ends LEFT JOIN steady USING (city_id, first_month, last_month)
GROUP BY ALL
