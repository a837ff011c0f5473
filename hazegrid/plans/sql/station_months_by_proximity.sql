WITH unregistered AS (
    SELECT location_id, month, longitude AS lon, latitude AS lat
    FROM monthly_station_means ANTI JOIN usable_stations ON location_id = station_id
), points AS (
    FROM unregistered JOIN stations_in_box ON latitude BETWEEN lat - 0.01 AND lat + 0.01
), closest AS (
    SELECT row_id, month, location_id AS nearest_id, sqrt((x - station_x) ** 2 + (y - station_y) ** 2) AS distance
    FROM ($utm_from_degrees)
    WHERE distance <= 500
    QUALIFY row_number() OVER (PARTITION BY row_id, month ORDER BY distance, location_id) = 1
), matched AS (
    SELECT s.*, CASE WHEN location_id IS NOT NULL THEN 'id' WHEN nearest_id IS NOT NULL THEN 'distance'
           ELSE 'none' END AS matched_by,
           coalesce(m.location_id, nearest_id) AS location_id
    FROM sample_satellite_at_stations s LEFT JOIN closest USING (row_id, month)
    LEFT JOIN monthly_station_means m ON m.location_id = station_id AND m.month = s.month
)
SELECT matched.*, mean_pm25 AS ground_pm25, reliable FROM matched LEFT JOIN monthly_station_means
       USING (location_id, month)
