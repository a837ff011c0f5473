WITH locations AS (
    SELECT location_id, arg_min(longitude, row_id) AS lon, arg_min(latitude, row_id) AS lat
           FROM usable_readings GROUP BY 1
), points AS (
    SELECT * FROM locations JOIN stations_in_box ON usable AND latitude BETWEEN lat - 0.01 AND lat + 0.01
), closest AS (
    SELECT location_id, row_id AS station_row_id, station_id,
           sqrt((x - station_x) ** 2 + (y - station_y) ** 2) AS distance_m
    FROM ($utm_from_degrees)
    WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_m, row_id) = 1
)
SELECT location_id, station_row_id, station_id, distance_m FROM locations LEFT JOIN closest USING (location_id)
