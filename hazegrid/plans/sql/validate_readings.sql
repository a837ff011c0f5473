SELECT * EXCLUDE (day, month, days_in_month),
       location_id IS NULL OR latitude IS NULL OR longitude IS NULL OR value IS NULL
           OR date IS NULL AS _flag_missing_core,
       (latitude BETWEEN 6 AND 37.5 AND longitude BETWEEN 68 AND 97.5) IS NOT TRUE AS _flag_out_of_bbox,
       (value BETWEEN 0 AND 1000) IS NOT TRUE AS _flag_out_of_range,
       row_number() OVER (PARTITION BY location_id, date, parameter ORDER BY row_id) > 1 AS _flag_duplicate
FROM parse_readings
