WITH typed AS (
    SELECT row_id, station_id, station_name, city, state,
           if(regexp_full_match(COLUMNS('^(latitude|longitude)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(COLUMNS('^(latitude|longitude)$') AS DOUBLE), NULL) AS "\1",
           station_type, city_id
    FROM stations
)
SELECT *, 'CPCB' AS source,
       latitude IS NULL OR longitude IS NULL AS _flag_missing_coords,
       (latitude BETWEEN 6 AND 37.5 AND longitude BETWEEN 68 AND 97.5) IS NOT TRUE AS _flag_out_of_bbox,
       row_number() OVER (PARTITION BY station_id ORDER BY row_id) > 1 AS _flag_duplicate_station,
       row_number() OVER (PARTITION BY latitude, longitude ORDER BY row_id) > 1 AS _flag_duplicate_location
FROM typed
