WITH points AS (
    SELECT epsg, x0 + (col_idx + 0.5) * dx AS x, y0 + (row_idx + 0.5) * dy AS y, people
    FROM validate_population JOIN raster_georeferences USING (city_id)
    WHERE layer = 'population' AND (epsg = 4326 OR epsg BETWEEN 32601 AND 32660 OR epsg BETWEEN 32701 AND 32760)
), centres AS (
    SELECT 'satellite' AS layer, 50 AS per_degree, month, lon, lat, pm25 AS value FROM validate_satellite
    UNION ALL
    SELECT 'population', 1200, NULL, if(epsg = 4326, x, lon), if(epsg = 4326, y, lat), people FROM ($degrees_from_utm)
)
SELECT layer, per_degree, month, floor((90 - lat) * per_degree)::INT AS row_idx,
       floor((lon + 180) * per_degree)::INT AS col_idx, avg(value) AS value
FROM centres
WHERE value IS NOT NULL
GROUP BY ALL
