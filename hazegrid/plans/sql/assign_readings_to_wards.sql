WITH edges AS (
    SELECT feature_id, polygon_idx, lon, lat, lead(lon) OVER ring AS next_lon, lead(lat) OVER ring AS next_lat
    FROM reproject_boundaries
    WINDOW ring AS (PARTITION BY feature_id, polygon_idx, ring_idx ORDER BY vertex_idx)
), holders AS (
    SELECT longitude, latitude, feature_id
    FROM (SELECT DISTINCT longitude, latitude FROM parse_readings) JOIN edges
      ON latitude >= least(lat, next_lat) AND latitude < greatest(lat, next_lat)
    WHERE longitude < lon + (latitude - lat) / (next_lat - lat) * (next_lon - lon)
    GROUP BY longitude, latitude, feature_id, polygon_idx
    HAVING count(*) % 2 = 1
), firsts AS (
    SELECT longitude, latitude, count(DISTINCT feature_id) AS n_features, min(feature_id) AS feature_id
    FROM holders GROUP BY longitude, latitude
)
SELECT row_id, location_id, coalesce(n_features, 0) AS n_features, feature_id, city_id, ward_name
FROM parse_readings LEFT JOIN firsts USING (longitude, latitude) LEFT JOIN boundaries USING (feature_id)
