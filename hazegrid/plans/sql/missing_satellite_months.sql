WITH expected AS (
    SELECT city_id, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
           FROM satellite_cells))::DATE AS month
    FROM (SELECT city_id FROM boundaries UNION SELECT city_id FROM satellite_cells)
)
SELECT city_id, month, if(count(lat) = 0, 'absent', 'all_invalid') AS reason
FROM expected LEFT JOIN validate_satellite USING (city_id, month)
GROUP BY city_id, month
HAVING count(pm25) = 0
